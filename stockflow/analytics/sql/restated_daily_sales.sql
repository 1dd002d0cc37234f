WITH merged_closes AS (
    SELECT shop_id, product_id, variant_title, snapshot_timestamp::DATE AS sale_date,
           max_by(qty, snapshot_timestamp) AS qty
    FROM (
        SELECT shop_id, product_id, variant_title, snapshot_timestamp, coalesce(sum(variant_qty), 0)::BIGINT AS qty
        FROM merged_history WHERE product_id IS NOT NULL AND variant_title <> '' GROUP BY ALL
    )
    GROUP BY ALL
),
merged_daily AS (
    SELECT *,
           greatest(lag(qty) OVER (PARTITION BY shop_id, product_id, variant_title ORDER BY sale_date) - qty, 0)
               AS units
    FROM merged_closes
)
SELECT shop_id, product_id, variant_title, sale_date, coalesce(sold, 0) AS units_before,
       coalesce(units, 0) AS units_after, units_after - units_before AS correction
FROM daily FULL JOIN merged_daily USING (shop_id, product_id, variant_title, sale_date)
JOIN (SELECT shop_id, max(sale_date) AS published_until FROM closes GROUP BY ALL) USING (shop_id)
WHERE correction <> 0 AND sale_date <= published_until
