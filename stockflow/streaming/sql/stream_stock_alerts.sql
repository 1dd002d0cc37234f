SELECT shop_id, product_id, variant_title, snapshot_timestamp, alert, previous_qty, variant_qty
FROM (
    SELECT *, 'sold_out' AS alert FROM moves WHERE previous_qty > 0 AND variant_qty <= 0
    UNION ALL
    SELECT *, 'oversold' FROM moves WHERE previous_qty >= 0 AND variant_qty < 0
    UNION ALL
    SELECT *, 'back_in_stock' FROM moves WHERE previous_qty <= 0 AND variant_qty > 0
)
