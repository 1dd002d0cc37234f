SELECT row_number() OVER (ORDER BY shop_id, product_id, variant_title, snapshot_timestamp) AS row_position,
       shop_id, product_id, variant_title, snapshot_timestamp, variant_qty
FROM stock
