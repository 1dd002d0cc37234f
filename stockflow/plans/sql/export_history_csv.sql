SELECT * EXCLUDE arrived_at REPLACE (
    nullif(product_page, '') AS product_page,
    nullif(product_handle, '') AS product_handle,
    nullif(product_title_he, '') AS product_title_he,
    nullif(tags, '') AS tags,
    nullif(variant_title, '') AS variant_title,
    nullif(variant_currency, '') AS variant_currency,
    nullif(published_time, '') AS published_time
)
FROM stock_history
