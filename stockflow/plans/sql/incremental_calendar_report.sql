-- history: merged_history
SELECT * FROM calendar
