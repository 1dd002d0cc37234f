SELECT shop_id, month_start,
       (row_number() OVER (PARTITION BY shop_id, month_start ORDER BY units_sold DESC, product_id))::INT AS sales_rank,
       product_id, units_sold,
       units_sold / sum(units_sold) OVER (PARTITION BY shop_id, month_start) AS shop_share
FROM (SELECT shop_id, product_id, month_start, sum(sold)::BIGINT AS units_sold FROM daily GROUP BY ALL)
WHERE units_sold > 0
QUALIFY sales_rank <= 10
