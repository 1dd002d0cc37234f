SELECT row_seq, shop_id, strftime(snapshot_timestamp, '%Y-%m-%d_%H-%M') AS snapshot_id, run_no,
       * EXCLUDE (row_seq, shop_id, run_no, snapshot_timestamp, arrived_at)
FROM winning_runs
