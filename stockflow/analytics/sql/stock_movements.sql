SELECT shop_id, product_id, variant_title, snapshot_timestamp, previous_timestamp, variant_qty,
       variant_qty - previous_qty AS qty_change, sold AS units_sold, added AS units_added
FROM moves
