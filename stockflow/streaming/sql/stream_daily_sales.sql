SELECT shop_id, sale_date, count(*) AS variants, sum(variant_qty)::BIGINT AS closing_stock,
       sum(sold)::BIGINT AS units_sold
FROM daily GROUP BY ALL
