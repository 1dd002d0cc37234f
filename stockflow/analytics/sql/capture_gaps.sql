SELECT *, median(gap_minutes) OVER (PARTITION BY shop_id) AS median_minutes
FROM (
    SELECT shop_id, snapshot_timestamp AS gap_start,
           lead(snapshot_timestamp) OVER (PARTITION BY shop_id ORDER BY snapshot_timestamp) AS gap_end,
           date_diff('minute', gap_start, gap_end) AS gap_minutes
    FROM (SELECT DISTINCT shop_id, snapshot_timestamp FROM stock_history)
)
QUALIFY gap_minutes > 3 * median_minutes
