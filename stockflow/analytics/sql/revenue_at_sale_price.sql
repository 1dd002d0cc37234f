SELECT shop_id, product_id, variant_title, date_trunc('month', snapshot_timestamp)::DATE AS month_start,
       sum(sold)::BIGINT AS units_sold,
       sum(if(in_force IS NULL, sold, 0))::BIGINT AS unpriced_units,
       coalesce(sum(sold * in_force), 0) AS revenue,
       sum(sold) * max(latest) AS revenue_at_latest_price
FROM (
    SELECT *,
           max_by(variant_price, snapshot_timestamp) OVER (series ORDER BY snapshot_timestamp) AS in_force,
           max_by(variant_price, snapshot_timestamp) OVER series AS latest
    FROM moves
    WINDOW series AS (PARTITION BY shop_id, product_id, variant_title)
)
WHERE sold > 0
GROUP BY ALL
