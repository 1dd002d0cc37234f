SELECT shop_id, option_no, option_value, count(*) AS variants, sum(total_sales)::BIGINT AS units_sold,
       count(*) FILTER (variant_qty <= 0) AS sold_out_variants
FROM (
    SELECT *, generate_subscripts(split(variant_title, ' / '), 1)::INT AS option_no,
           trim(lower(unnest(split(variant_title, ' / '))), ' ') AS option_value
    FROM totals
)
WHERE option_value <> ''
GROUP BY ALL
