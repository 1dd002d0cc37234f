WITH page_data AS (
    SELECT crawl_id, url, list([product_handle, block] ORDER BY block_pos) AS data FROM blocks GROUP BY ALL
)
SELECT shop_id, url, count(*) AS captures, count(*) FILTER (changed) AS changes,
       count(DISTINCT data) AS versions, max(captured_at) FILTER (changed) AS last_changed_at
FROM (
    SELECT *, data <> lag(data) OVER (PARTITION BY shop_id, url ORDER BY captured_at, crawl_id) AS changed
    FROM page_data JOIN crawls USING (crawl_id)
)
GROUP BY ALL
