WITH failing AS (
    SELECT shop_id, product_link, snapshot_timestamp, capture_no, count(error) > 0 AS had_error,
           capture_no - row_number() OVER (PARTITION BY shop_id, product_link ORDER BY capture_no) AS streak
    FROM link_failures JOIN captures USING (shop_id, snapshot_timestamp)
    GROUP BY shop_id, product_link, snapshot_timestamp, capture_no
)
SELECT shop_id, product_link, min(snapshot_timestamp) AS first_failed_at, max(snapshot_timestamp) AS last_failed_at,
       count(*) AS captures, count(*) FILTER (had_error) AS error_captures, max(capture_no) = max(last_no) AS is_open
FROM failing JOIN (SELECT shop_id, max(capture_no) AS last_no FROM captures GROUP BY ALL) USING (shop_id)
GROUP BY shop_id, product_link, streak
