SELECT shop_id, product_id, count(*) AS variants, count(*) FILTER (variant_qty <= 0) AS sold_out_variants,
       sum(total_sales)::BIGINT AS total_sales, sum(total_added)::BIGINT AS total_added,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(inventory_value), 0) AS inventory_value,
       coalesce(sum(refund_liability), 0) AS refund_liability,
       first(variant_title ORDER BY total_sales DESC, variant_title) FILTER (total_sales > 0) AS best_variant
FROM inventory GROUP BY ALL
