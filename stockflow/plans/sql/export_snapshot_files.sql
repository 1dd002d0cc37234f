SELECT shop_id || strftime(snapshot_timestamp, '/shop_products_%Y-%m-%d_%H-%M.csv') AS file_path,
       row_number() OVER (PARTITION BY shop_id, snapshot_timestamp ORDER BY row_seq) AS record_no,
       * EXCLUDE (row_seq, arrived_at, run_no) REPLACE (
           nullif(product_page, '') AS product_page,
           nullif(product_handle, '') AS product_handle,
           nullif(product_title_he, '') AS product_title_he,
           nullif(tags, '') AS tags,
           nullif(variant_title, '') AS variant_title,
           nullif(variant_currency, '') AS variant_currency,
           nullif(published_time, '') AS published_time,
           [regexp_replace(tag, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            FOR tag IN string_split(coalesce(tags, ''), ',')] AS tags_list
       )
FROM winning_runs
