SELECT *, snapshot_sales - daily_sales - first_day_sales AS netted_sales
FROM (SELECT shop_id, product_id, variant_title, total_sales AS snapshot_sales FROM totals)
JOIN (
    SELECT shop_id, product_id, variant_title, sum(sold)::BIGINT AS daily_sales FROM daily GROUP BY ALL
) USING (shop_id, product_id, variant_title)
JOIN (
    SELECT shop_id, product_id, variant_title, sum(sold)::BIGINT AS first_day_sales
    FROM moves JOIN totals USING (shop_id, product_id, variant_title)
    WHERE snapshot_timestamp::DATE = first_seen::DATE
    GROUP BY ALL
) USING (shop_id, product_id, variant_title)
