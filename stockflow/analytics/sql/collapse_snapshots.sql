SELECT shop_id, product_id, variant_title, snapshot_timestamp,
       coalesce(sum(variant_qty), 0)::BIGINT AS variant_qty,
       count(*) AS source_rows,
       max_by(variant_price, row_seq) AS variant_price,
       max_by(product_handle, row_seq) AS product_handle,
       max_by(product_title_he, row_seq) AS product_title_he,
       max_by(product_available, row_seq) AS product_available,
       max_by(variant_available, row_seq) AS variant_available
FROM sightings GROUP BY ALL
