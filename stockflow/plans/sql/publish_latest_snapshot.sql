SELECT * EXCLUDE arrived_at FROM stock_history
QUALIFY snapshot_timestamp = max(snapshot_timestamp) OVER (PARTITION BY shop_id)
