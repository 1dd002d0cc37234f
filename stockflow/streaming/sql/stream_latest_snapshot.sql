SELECT * EXCLUDE arrived_at FROM winning_runs
QUALIFY snapshot_timestamp = max(snapshot_timestamp) OVER (PARTITION BY shop_id)
