WITH priced AS (
    SELECT *, lag(variant_price) OVER series AS old_price, min(snapshot_timestamp) OVER series AS first_priced
    FROM stock
    WHERE variant_price IS NOT NULL
    WINDOW series AS (PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp)
)
SELECT shop_id, product_id, variant_title, snapshot_timestamp, old_price, variant_price AS new_price,
       variant_price / nullif(old_price, 0) AS price_ratio,
       lag(snapshot_timestamp, 1, first_priced) OVER (
           PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp
       ) AS old_price_since
FROM priced
WHERE variant_price <> old_price
