SELECT shop_id, product_id, variant_title, month_start,
       closing_stock + units_sold - units_added AS opening_stock, units_added, units_sold, closing_stock,
       if(opening_stock + units_added > 0, units_sold / (opening_stock + units_added), NULL) AS sell_through
FROM (
    SELECT shop_id, product_id, variant_title, date_trunc('month', snapshot_timestamp)::DATE AS month_start,
           sum(added)::BIGINT AS units_added, sum(sold)::BIGINT AS units_sold,
           max_by(variant_qty, snapshot_timestamp) AS closing_stock
    FROM moves GROUP BY ALL
)
