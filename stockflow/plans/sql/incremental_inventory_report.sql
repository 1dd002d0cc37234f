-- history: merged_history
SELECT * FROM inventory
