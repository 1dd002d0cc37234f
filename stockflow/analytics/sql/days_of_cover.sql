SELECT *, if(variant_qty <= 0, 0, variant_qty * tracked_days / nullif(units_28d, 0)) AS days_of_cover
FROM (
    SELECT shop_id, product_id, variant_title, as_of, max_by(variant_qty, sale_date) AS variant_qty,
           sum(if(sale_date > as_of - 28, sold, 0))::BIGINT AS units_28d,
           least(as_of - min(sale_date), 28)::INT AS tracked_days
    FROM (SELECT *, max(sale_date) OVER (PARTITION BY shop_id) AS as_of FROM daily)
    GROUP BY shop_id, product_id, variant_title, as_of
    HAVING max(sale_date) = as_of
)
