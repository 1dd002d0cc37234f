SELECT shop_id, product_id, variant_title, snapshot_timestamp, variant_qty - previous_qty AS qty_change, readings,
       lag(readings) OVER series AS previous_readings,
       if(readings = 0 OR previous_readings = 0, 'missing_quantity', 'repeat_count') AS reason
FROM moves
WINDOW series AS (PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp)
QUALIFY qty_change <> 0 AND readings <> previous_readings
