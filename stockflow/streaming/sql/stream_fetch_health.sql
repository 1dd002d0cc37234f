SELECT *, (fetch_errors + http_errors + empty_pages) / fetches AS failure_rate
FROM (
    SELECT shop_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS fetches,
           count(fetch_error) AS fetch_errors,
           count(*) FILTER (fetch_error IS NULL AND http_status >= 400) AS http_errors,
           count(*) FILTER (fetch_error IS NULL AND coalesce(http_status, 0) < 400 AND coalesce(html, '') = '')
               AS empty_pages
    FROM (SELECT DISTINCT * FROM shop_pages) JOIN crawls USING (crawl_id)
    GROUP BY ALL
)
