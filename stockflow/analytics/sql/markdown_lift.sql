WITH cuts AS (
    SELECT shop_id, product_id, variant_title, sale_date AS cut_date,
           lag(variant_price) OVER (PARTITION BY shop_id, product_id, variant_title ORDER BY sale_date) AS old_price,
           variant_price AS new_price
    FROM closes WHERE variant_price IS NOT NULL
    QUALIFY new_price < old_price
)
SELECT * EXCLUDE is_complete, units_after / nullif(units_before, 0) AS lift, is_complete
FROM (
    SELECT cuts.*,
           sum(if(sale_date - cut_date BETWEEN -13 AND 0, sold, 0))::BIGINT AS units_before,
           sum(if(sale_date - cut_date BETWEEN 1 AND 14, sold, 0))::BIGINT AS units_after,
           min(sale_date - cut_date) <= -14 AND max(sale_date - cut_date) >= 14 AS is_complete
    FROM cuts JOIN daily USING (shop_id, product_id, variant_title)
    GROUP BY ALL
)
