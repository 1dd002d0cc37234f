SELECT shop_id, product_id, variant_title, min(snapshot_timestamp) AS first_seen,
       max(snapshot_timestamp) AS last_seen, count(*) AS snapshots, variant_qty, variant_price
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp)
           - row_number() OVER (
               PARTITION BY shop_id, product_id, variant_title, variant_qty, variant_price ORDER BY snapshot_timestamp
           ) AS run
    FROM stock
)
GROUP BY shop_id, product_id, variant_title, variant_qty, variant_price, run
