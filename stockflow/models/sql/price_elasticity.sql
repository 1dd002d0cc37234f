WITH centred AS (
    SELECT shop_id, product_id, variant_title,
           ln(variant_price) - avg(ln(variant_price)) OVER series AS x, ln(1 + sold / gap) AS y
    FROM daily WHERE previous_qty > 0 AND variant_price > 0
    WINDOW series AS (PARTITION BY shop_id, product_id, variant_title)
    QUALIFY count(DISTINCT variant_price) OVER series > 1
)
SELECT shop_id, count(DISTINCT (product_id, variant_title)) AS variants, count(*) AS observations,
       sum(x * y) / sum(x * x) AS elasticity
FROM centred GROUP BY ALL
