SELECT row_seq, shop_id, product_page, product_handle, product_title_he, product_id, product_available,
       price_max, price_min, published_at, tags, variant_title, variant_available, variant_qty,
       variant_price, variant_currency,
       timezone('Asia/Jerusalem', published_at)::DATE AS published_date,
       strftime(timezone('Asia/Jerusalem', published_at), '%H:%M:%S') AS published_time,
       coalesce([regexp_replace(tag, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR tag IN split(tags, ',')], [])
           AS tags_list,
       snapshot_timestamp
FROM typed_scraped
ANTI JOIN (
    SELECT raw.shop_id, raw.snapshot_timestamp
    FROM scraped_variants raw JOIN typed_scraped typed USING (row_seq)
    WHERE (raw.price_max IS NOT NULL AND typed.price_max IS NULL)
       OR (raw.price_min IS NOT NULL AND typed.price_min IS NULL)
       OR (raw.variant_price IS NOT NULL AND typed.variant_price IS NULL)
) USING (shop_id, snapshot_timestamp)
