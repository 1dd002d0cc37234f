SELECT * EXCLUDE fetch_id FROM blocks
