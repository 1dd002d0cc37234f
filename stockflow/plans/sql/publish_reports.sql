-- history: merged_history
SELECT inventory.* REPLACE (
           nullif(product_handle, '') AS product_handle, nullif(product_title_he, '') AS product_title_he
       ),
       calendar_rows, weekday_units, month_units
FROM inventory JOIN (
    SELECT shop_id, product_id, variant_title, count(*) AS calendar_rows,
           sum(qty_sold_total) FILTER (type = 'Weekday')::BIGINT AS weekday_units,
           sum(qty_sold_total) FILTER (type = 'Month')::BIGINT AS month_units
    FROM calendar GROUP BY ALL
) USING (shop_id, product_id, variant_title)
