SELECT shop_id, snapshot_timestamp,
       CASE WHEN run_no IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'replaced' END AS merge_action,
       run_no, coalesce(stored, 0) AS rows_before, rows_after, total_qty
FROM (
    SELECT shop_id, snapshot_timestamp, run_no, count(*) AS rows_after,
           coalesce(sum(variant_qty), 0)::BIGINT AS total_qty
    FROM merged_history GROUP BY ALL
)
LEFT JOIN (
    SELECT shop_id, snapshot_timestamp, count(*) AS stored FROM stock_history GROUP BY ALL
) USING (shop_id, snapshot_timestamp)
