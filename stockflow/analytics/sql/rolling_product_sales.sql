SELECT *,
       (sum(units_sold) OVER (dates RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS units_7d,
       (sum(units_sold) OVER (dates RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS units_28d,
       (sum(units_sold) OVER dates)::BIGINT AS units_to_date
FROM (SELECT shop_id, product_id, sale_date, sum(sold)::BIGINT AS units_sold FROM daily GROUP BY ALL)
WINDOW dates AS (PARTITION BY shop_id, product_id ORDER BY sale_date)
