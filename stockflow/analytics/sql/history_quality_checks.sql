SELECT *, lag(row_count) OVER (PARTITION BY shop_id ORDER BY snapshot_timestamp) AS previous_row_count,
       coalesce(row_count < previous_row_count / 2, false) AS looks_partial
FROM (
    SELECT shop_id, snapshot_timestamp, count(*) AS row_count, count(*) - count(variant) AS keyless_rows,
           count(variant) - count(DISTINCT variant) AS repeated_rows,
           count(*) - count(variant_qty) AS null_qty_rows,
           count(*) - count(variant_price) AS null_price_rows,
           count(*) FILTER (variant_qty < 0) AS oversold_rows,
           count(*) FILTER (variant_price < price_min OR variant_price > price_max) AS price_conflicts,
           count(*) FILTER (variant_available <> (variant_qty > 0)) AS flag_conflicts
    FROM (SELECT *, product_id || '_' || nullif(variant_title, '') AS variant FROM stock_history)
    GROUP BY ALL
)
