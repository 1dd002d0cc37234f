SELECT shop_id, product_id, variant_title, variant_qty, last_sold_at,
       (newest::DATE - coalesce(last_sold_at, first_seen)::DATE)::INT AS idle_days,
       variant_qty * variant_price AS tied_value
FROM (SELECT *, max(last_seen) OVER (PARTITION BY shop_id) AS newest FROM totals)
JOIN attributes USING (shop_id, product_id, variant_title)
LEFT JOIN (
    SELECT shop_id, product_id, variant_title, max(snapshot_timestamp) AS last_sold_at
    FROM moves WHERE sold > 0 GROUP BY ALL
) USING (shop_id, product_id, variant_title)
WHERE last_seen = newest AND variant_qty > 0 AND idle_days >= 60
