WITH rises AS (
    SELECT shop_id, product_id, variant_title, snapshot_timestamp AS restocked_at,
           previous_qty AS stock_before, added AS units_added,
           lead(snapshot_timestamp) OVER (
               PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp
           ) AS next_restock_at
    FROM moves WHERE added > 0
)
SELECT rises.*, sum(sold)::BIGINT AS units_sold, min(snapshot_timestamp) FILTER (variant_qty <= 0) AS sold_out_at
FROM rises JOIN moves USING (shop_id, product_id, variant_title)
WHERE snapshot_timestamp >= restocked_at AND (next_restock_at IS NULL OR snapshot_timestamp < next_restock_at)
GROUP BY ALL
