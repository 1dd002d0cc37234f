WITH presence AS (
    SELECT shop_id, product_id, variant_title, snapshot_timestamp,
           readings IS NOT NULL AS is_present,
           lag(is_present) OVER series AS was_present,
           max(if(is_present, snapshot_timestamp, NULL)) OVER (
               series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS seen_before
    FROM totals
    JOIN (SELECT DISTINCT shop_id, snapshot_timestamp FROM stock) USING (shop_id)
    LEFT JOIN stock USING (shop_id, product_id, variant_title, snapshot_timestamp)
    WINDOW series AS (PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp)
)
SELECT shop_id, product_id, variant_title, snapshot_timestamp,
       CASE WHEN was_present THEN 'dropped' WHEN seen_before IS NULL THEN 'listed' ELSE 'returned' END AS change_kind,
       seen_before AS last_seen
FROM presence
WHERE is_present <> was_present
