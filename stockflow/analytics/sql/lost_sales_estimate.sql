SELECT *, in_stock_units * out_of_stock_minutes / nullif(in_stock_minutes, 0) AS unserved_units
FROM (
    SELECT shop_id, product_id, variant_title,
           sum(if(previous_qty > 0, span, 0))::BIGINT AS in_stock_minutes,
           sum(if(previous_qty <= 0, span, 0))::BIGINT AS out_of_stock_minutes,
           sum(if(previous_qty > 0, sold, 0))::BIGINT AS in_stock_units,
           sum(if(previous_qty <= 0, sold, 0))::BIGINT AS backordered_units
    FROM (SELECT *, date_diff('minute', previous_timestamp, snapshot_timestamp) AS span FROM moves)
    GROUP BY shop_id, product_id, variant_title
    HAVING bool_or(previous_qty <= 0)
)
