WITH RECURSIVE steps AS (
    SELECT shop_id, product_id, variant_title, sale_date, sold / gap AS daily_rate, pow(0.9, gap) AS kept,
           row_number() OVER (PARTITION BY shop_id, product_id, variant_title ORDER BY sale_date) AS step
    FROM daily WHERE previous_qty > 0
),
levels AS (
    SELECT *, daily_rate AS demand_level FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, steps.kept * demand_level + (1 - steps.kept) * steps.daily_rate
    FROM levels JOIN steps USING (shop_id, product_id, variant_title)
    WHERE steps.step = levels.step + 1
)
SELECT * EXCLUDE (kept, step) FROM levels
