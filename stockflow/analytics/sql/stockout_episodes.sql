SELECT shop_id, product_id, variant_title, min(snapshot_timestamp) AS started_at, restocked_at,
       count(*) AS snapshots, min(variant_qty) AS lowest_stock,
       date_diff('minute', started_at, coalesce(restocked_at, max(snapshot_timestamp))) AS duration_minutes
FROM (
    SELECT *, min(if(variant_qty > 0, snapshot_timestamp, NULL)) OVER (
                  PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp DESC
              ) AS restocked_at
    FROM stock
)
WHERE variant_qty <= 0
GROUP BY shop_id, product_id, variant_title, restocked_at
