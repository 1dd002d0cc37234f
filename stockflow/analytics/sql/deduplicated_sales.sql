WITH clean AS (
    SELECT *,
           qty - lag(qty) OVER (PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp) AS change
    FROM (
        SELECT shop_id, product_id, variant_title, snapshot_timestamp, max_by(variant_qty, row_seq) AS qty
        FROM sightings WHERE variant_qty IS NOT NULL GROUP BY ALL
    )
)
SELECT *, reported_sales - clean_sales AS overcount
FROM (
    SELECT shop_id, product_id, variant_title, sum(greatest(-change, 0))::BIGINT AS clean_sales,
           sum(greatest(change, 0))::BIGINT AS clean_added, max_by(qty, snapshot_timestamp) AS clean_qty,
           total_sales AS reported_sales
    FROM totals LEFT JOIN clean USING (shop_id, product_id, variant_title)
    GROUP BY ALL
)
