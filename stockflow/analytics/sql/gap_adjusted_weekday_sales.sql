WITH covered AS (
    SELECT *, dayname(sale_date - days_back::INT) AS weekday_name
    FROM (SELECT *, unnest(range(gap)) AS days_back FROM daily)
),
weeks AS (
    SELECT DISTINCT shop_id, product_id, dayname(DATE '2024-01-01' + unnest(range(7))::INT) AS weekday_name FROM totals
)
SELECT shop_id, product_id, weekday_name, sum(if(days_back = 0, sold, 0))::BIGINT AS booked_units,
       coalesce(sum(sold / gap), 0) AS spread_units, count(days_back) AS covered_days
FROM weeks LEFT JOIN covered USING (shop_id, product_id, weekday_name)
GROUP BY ALL
