SELECT *, total_sales / nullif(sum(total_sales) OVER (PARTITION BY segment), 0) AS segment_share
FROM (
    SELECT shop_id, shop_name, segment, count(DISTINCT product_id) AS products, count(product_id) AS variants,
           count(*) FILTER (variant_qty < 0) AS oversold_variants,
           coalesce(sum(total_sales), 0)::BIGINT AS total_sales,
           coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(inventory_value), 0) AS inventory_value,
           coalesce(sum(refund_liability), 0) AS refund_liability
    FROM shops LEFT JOIN inventory USING (shop_id) GROUP BY ALL
)
