SELECT shop_id, product_id, variant_title, sale_date, variant_qty, variant_price, product_handle,
       product_title_he, product_available, variant_available,
       coalesce(variant_qty - previous_qty, 0) AS qty_change, sold AS qty_sold,
       dayname(sale_date) AS weekday_name, monthname(sale_date) AS month_name
FROM daily
JOIN (
    SELECT shop_id, product_id, variant_title, snapshot_timestamp::DATE AS sale_date,
           max_by(product_handle, place) AS product_handle,
           max_by(product_title_he, place) AS product_title_he,
           max_by(product_available, place) AS product_available,
           max_by(variant_available, place) AS variant_available
    FROM sightings GROUP BY ALL
) USING (shop_id, product_id, variant_title, sale_date)
