WITH month_ends AS (
    SELECT shop_id, last_day(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))) AS month_end
    FROM daily GROUP BY shop_id
),
positions AS (
    SELECT shop_id, product_id, variant_title, month_end, max_by(variant_qty, sale_date) AS units,
           round_even(max_by(variant_price, sale_date) * 100, 0) / 100 AS price
    FROM month_ends JOIN closes USING (shop_id)
    WHERE sale_date <= month_end
    GROUP BY ALL
)
SELECT shop_id, month_end, count(*) AS variants, count(*) - count(price) AS unpriced_variants,
       sum(greatest(units, 0))::BIGINT AS units_in_stock,
       coalesce(sum(greatest(units, 0) * price), 0) AS inventory_value,
       sum(least(units, 0))::BIGINT AS units_oversold,
       coalesce(sum(least(units, 0) * price), 0) AS refund_liability
FROM positions GROUP BY ALL
