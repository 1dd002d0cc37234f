WITH RECURSIVE steps AS (
    SELECT shop_id, product_id, snapshot_timestamp AS last_seen,
           lead(snapshot_timestamp) OVER (PARTITION BY shop_id, product_id ORDER BY snapshot_timestamp) AS first_seen
    FROM (SELECT DISTINCT shop_id, product_id, snapshot_timestamp FROM stock)
),
renames AS (
    SELECT shop_id, product_id, variant_title, next_title
    FROM steps
    JOIN (
        SELECT shop_id, product_id, last_seen, min(variant_title) AS variant_title
        FROM totals GROUP BY shop_id, product_id, last_seen HAVING count(*) = 1
    ) USING (shop_id, product_id, last_seen)
    JOIN (
        SELECT shop_id, product_id, first_seen, min(variant_title) AS next_title
        FROM totals GROUP BY shop_id, product_id, first_seen HAVING count(*) = 1
    ) USING (shop_id, product_id, first_seen)
),
paths AS (
    SELECT shop_id, product_id, variant_title, variant_title AS origin, 0 AS length FROM totals
    UNION ALL
    SELECT shop_id, product_id, next_title, origin, length + 1
    FROM paths JOIN renames USING (shop_id, product_id, variant_title)
)
SELECT shop_id, product_id, variant_title, original_title,
       max_by(variant_title, renames_before) OVER (PARTITION BY shop_id, product_id, original_title) AS current_title,
       renames_before
FROM (
    SELECT shop_id, product_id, variant_title, max_by(origin, length) AS original_title, max(length) AS renames_before
    FROM paths GROUP BY ALL
)
