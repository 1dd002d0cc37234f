WITH seen AS (
    SELECT DISTINCT shop_id, product_id, snapshot_timestamp AS last_seen, product_page AS product_link
    FROM stock_history WHERE product_id IS NOT NULL
),
gaps AS (
    SELECT *, lead(last_seen) OVER (PARTITION BY shop_id, product_id ORDER BY last_seen) AS next_seen
    FROM (SELECT DISTINCT shop_id, product_id, last_seen FROM seen)
)
SELECT shop_id, product_id, snapshot_timestamp, last_seen,
       CASE WHEN count(error) > 0 THEN 'fetch_error' WHEN count(product_handle) > 0 THEN 'no_block'
            ELSE 'unexplained' END AS reason
FROM (
    SELECT * FROM gaps JOIN captures USING (shop_id)
    WHERE snapshot_timestamp > last_seen AND snapshot_timestamp < next_seen
)
JOIN seen USING (shop_id, product_id, last_seen)
LEFT JOIN link_failures USING (shop_id, snapshot_timestamp, product_link)
GROUP BY ALL
