SELECT *, (units_sold - median_units) / greatest(median_deviation, 1) AS score
FROM (
    SELECT shop_id, product_id, variant_title, sale_date, sold AS units_sold,
           median(sold) OVER series AS median_units, mad(sold::DOUBLE) OVER series AS median_deviation
    FROM daily WHERE sold > 0
    WINDOW series AS (PARTITION BY shop_id, product_id, variant_title)
    QUALIFY count(*) OVER series >= 10
)
WHERE score > 5
