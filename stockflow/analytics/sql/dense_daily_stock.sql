SELECT dates.*, variant_qty, (stock_date - sale_date)::INT AS days_since_seen
FROM (
    SELECT shop_id, product_id, variant_title,
           unnest(generate_series(first_seen::DATE, last_seen::DATE, INTERVAL 1 DAY))::DATE AS stock_date
    FROM totals
) dates
ASOF JOIN closes
    ON dates.shop_id = closes.shop_id AND dates.product_id = closes.product_id
    AND dates.variant_title = closes.variant_title AND stock_date >= sale_date
