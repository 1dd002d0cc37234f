WITH lots AS (
    SELECT shop_id, product_id, variant_title, snapshot_timestamp AS received_at,
           if(previous_qty IS NULL, variant_qty, added) AS lot_units
    FROM moves WHERE lot_units > 0
)
SELECT lots.*,
       least(lot_units, variant_qty + lot_units - sum(lot_units) OVER newest_first)::BIGINT AS remaining_units,
       (last_seen::DATE - received_at::DATE)::INT AS age_days
FROM lots JOIN totals USING (shop_id, product_id, variant_title)
WINDOW newest_first AS (PARTITION BY shop_id, product_id, variant_title ORDER BY received_at DESC)
QUALIFY remaining_units > 0
