SELECT shop_id, grain, date_trunc(grain, sale_date)::DATE AS period_start, sum(sold)::BIGINT AS units_sold,
       count(DISTINCT (product_id, variant_title)) AS observed_variants,
       count(DISTINCT (product_id, variant_title)) FILTER (sold > 0) AS selling_variants,
       count(DISTINCT sale_date) AS observed_days
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM daily)
GROUP BY ALL
