WITH quotes AS (
    SELECT coalesce(segment, '(none)') AS segment, shop_id, product_id, variant_title,
           date_trunc('month', snapshot_timestamp)::DATE AS month_start,
           max_by(variant_price, place) AS price, max_by(variant_currency, place) AS currency
    FROM sightings LEFT JOIN shops USING (shop_id)
    WHERE variant_price > 0 AND variant_currency IS NOT NULL
    GROUP BY ALL
),
quoted_months AS (
    SELECT segment, month_start, count(*) AS quoted, count(old_price) AS matched, geomean(price / old_price) AS ratio
    FROM quotes LEFT JOIN (
        SELECT shop_id, product_id, variant_title, currency, price AS old_price,
               (month_start + INTERVAL 1 MONTH)::DATE AS month_start
        FROM quotes
    ) USING (shop_id, product_id, variant_title, currency, month_start)
    GROUP BY ALL
)
SELECT segment, month_start, coalesce(quoted, 0) AS quoted_variants, coalesce(matched, 0) AS matched_variants,
       coalesce(ratio, 1) AS monthly_ratio,
       100 * product(coalesce(ratio, 1)) OVER (PARTITION BY segment ORDER BY month_start) AS price_index
FROM (
    SELECT segment, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM quotes GROUP BY segment
) LEFT JOIN quoted_months USING (segment, month_start)
