SELECT *, units_sold / products AS units_per_product
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS age_months,
           count(DISTINCT (shop_id, product_id)) AS products, sum(sold)::BIGINT AS units_sold
    FROM daily
    JOIN (
        SELECT shop_id, product_id, date_trunc('month', min(published_date))::DATE AS cohort_month
        FROM sightings GROUP BY ALL
    ) USING (shop_id, product_id)
    WHERE month_start >= cohort_month
    GROUP BY ALL
)
