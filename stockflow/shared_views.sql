WITH RECURSIVE
-- The history with each incoming snapshot's greatest run added or put in place of the stored one.
winning_runs AS (
    SELECT DISTINCT * FROM incoming_snapshots
    QUALIFY run_no = max(run_no) OVER (PARTITION BY shop_id, snapshot_timestamp)
),
merged_history AS (
    SELECT * FROM stock_history ANTI JOIN winning_runs USING (shop_id, snapshot_timestamp)
    UNION ALL BY NAME
    SELECT * FROM winning_runs
),
-- History rows that name a variant. DuckDB's max_by skips null values, so max_by(x, place) is
-- the last non-null x.
sightings AS (
    SELECT *, (snapshot_timestamp, row_seq) AS place
    FROM $history
    WHERE product_id IS NOT NULL AND variant_title <> ''
),
attributes AS (
    SELECT shop_id, product_id, variant_title,
           product_id || '_' || variant_title AS product_variant_id,
           max_by(variant_price, place) AS variant_price,
           max_by(product_handle, place) AS product_handle,
           max_by(product_title_he, place) AS product_title_he,
           max_by(product_available, place) AS product_available,
           max_by(variant_available, place) AS variant_available
    FROM sightings GROUP BY ALL
),
stock AS (
    SELECT shop_id, product_id, variant_title, snapshot_timestamp,
           coalesce(sum(variant_qty), 0)::BIGINT AS variant_qty,
           max_by(variant_price, row_seq) AS variant_price,
           count(variant_qty) AS readings
    FROM sightings GROUP BY ALL
),
moves AS (
    SELECT *,
           lag(snapshot_timestamp) OVER series AS previous_timestamp,
           lag(variant_qty) OVER series AS previous_qty,
           greatest(previous_qty - variant_qty, 0) AS sold,
           greatest(variant_qty - previous_qty, 0) AS added
    FROM stock
    WINDOW series AS (PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp)
),
closes AS (
    SELECT shop_id, product_id, variant_title, snapshot_timestamp::DATE AS sale_date,
           max_by(variant_qty, snapshot_timestamp) AS variant_qty,
           max_by(variant_price, snapshot_timestamp) AS variant_price
    FROM stock GROUP BY ALL
),
daily AS (
    SELECT *,
           date_trunc('month', sale_date)::DATE AS month_start,
           sale_date - lag(sale_date) OVER series AS gap,
           lag(variant_qty) OVER series AS previous_qty,
           greatest(previous_qty - variant_qty, 0) AS sold
    FROM closes
    WINDOW series AS (PARTITION BY shop_id, product_id, variant_title ORDER BY sale_date)
),
totals AS (
    SELECT shop_id, product_id, variant_title,
           sum(sold)::BIGINT AS total_sales,
           sum(added)::BIGINT AS total_added,
           min(snapshot_timestamp) AS first_seen,
           max(snapshot_timestamp) AS last_seen,
           min_by(variant_qty, snapshot_timestamp) AS opening_qty,
           max_by(variant_qty, snapshot_timestamp) AS variant_qty,
           round_even(max_by(variant_price, snapshot_timestamp) * 100, 0) AS cents
    FROM moves GROUP BY ALL
),
inventory AS (
    SELECT shop_id, product_variant_id, product_id, variant_title, total_sales, total_added,
           cents / 100 AS variant_price, product_handle, product_title_he, variant_qty,
           total_sales * (cents / 100) AS revenue,
           if(variant_qty > 0, variant_qty * (cents / 100), 0) AS inventory_value,
           if(variant_qty < 0 AND cents IS DISTINCT FROM 0, variant_qty * (cents / 100), 0) AS refund_liability
    FROM totals JOIN attributes USING (shop_id, product_id, variant_title)
),
calendar AS (
    SELECT shop_id, product_variant_id, product_id, variant_title, product_handle, product_title_he,
           product_available, variant_available, time_dimension, sum(sold)::BIGINT AS qty_sold_total, type
    FROM (
        SELECT *, 'Weekday' AS type, dayname(sale_date) AS time_dimension FROM daily
        UNION ALL
        SELECT *, 'Month', monthname(sale_date) FROM daily
    ) JOIN attributes USING (shop_id, product_id, variant_title)
    GROUP BY ALL
),
-- The pairs of products whose latest titles share at least seven tenths of their words.
title_words AS (
    SELECT shop_id, product_id, len(words) AS size, unnest(words) AS word
    FROM (
        SELECT shop_id, product_id, list_distinct(regexp_extract_all(
                   lower(max_by(product_title_he, (snapshot_timestamp, row_seq))), '[^\s\v\x85\pZ]+'
               )) AS words
        FROM stock_history WHERE product_id IS NOT NULL GROUP BY ALL
    )
),
similar_titles AS (
    SELECT one.shop_id, one.product_id, two.shop_id AS other_shop_id, two.product_id AS other_product_id,
           count(*) / (max(one.size + two.size) - count(*)) AS similarity
    FROM title_words one JOIN title_words two USING (word)
    WHERE (one.shop_id, one.product_id) <> (two.shop_id, two.product_id)
    GROUP BY 1, 2, 3, 4
    HAVING similarity >= 0.7
),
-- Every capture of a shop that left a trace in the history or in the failure logs.
captures AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY snapshot_timestamp) AS capture_no
    FROM (
        SELECT shop_id, snapshot_timestamp FROM stock_history
        UNION
        SELECT shop_id, snapshot_timestamp FROM link_failures
    )
),
-- The data blocks on the latest fetch of each page, and the variants in them.
blocks AS (
    SELECT crawl_id, url, fetch_id,
           (generate_subscripts(handles, 1) - 1)::INT AS block_pos,
           unnest(handles) AS product_handle,
           unnest(texts) AS block
    FROM (
        SELECT *, '(?s)aco_allProducts\.set\(`([^`]+)`\s*,\s*(\{.*?\})\);' AS pattern,
               regexp_extract_all(html, pattern, 1) AS handles,
               regexp_extract_all(html, pattern, 2) AS texts
        FROM shop_pages
        QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetch_id DESC) = 1
    )
    WHERE fetch_error IS NULL
),
flat_variants AS (
    SELECT crawl_id, url, block_pos,
           (generate_subscripts(regexp_extract_all(block, pattern), 1) - 1)::INT AS variant_pos,
           fetch_id, product_handle,
           unnest(regexp_extract_all(block, pattern, 1)) AS variant_available,
           unnest(regexp_extract_all(block, pattern, 2)) AS variant_qty,
           replace(unnest(regexp_extract_all(block, pattern, 3)), ',', '') AS variant_price,
           unnest(regexp_extract_all(block, pattern, 4)) AS variant_currency,
           unnest(regexp_extract_all(block, pattern, 5)) AS variant_title
    FROM (
        SELECT *, '(?s)\{\s*availableForSale\s*:\s*(true|false).*?quantityAvailable\s*:\s*(-?\d+)'
                  || '.*?price\s*:\s*\{\s*amount\s*:\s*`?([\d.,]+)`,\s*currencyCode\s*:\s*`?([\pL\pN_]+)`'
                  || '.*?title\s*:\s*`(.*?)`' AS pattern
        FROM blocks
    )
),
-- Scraped rows with each value typed, or null where it breaks its rule.
typed_scraped AS (
    SELECT * EXCLUDE (product_id, variant_qty, product_available, variant_available,
                      price_max, price_min, variant_price, published_at),
           try_cast(regexp_extract(COLUMNS('product_id|variant_qty'), '\A-?[0-9]+\z') AS BIGINT),
           try_cast(regexp_extract(COLUMNS('_available'), '\A(true|false)\z') AS BOOLEAN),
           try_cast(regexp_extract(replace(COLUMNS('price'), ',', ''), '\A([0-9]+\.?[0-9]*|\.[0-9]+)\z') AS DOUBLE),
           CASE WHEN regexp_full_match(published_at, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d( ?(Z|[+-]\d\d:?\d\d))?')
                THEN try_strptime(
                    published_at[1:10] || ' ' || published_at[12:19]
                        || coalesce(nullif(translate(published_at[20:], ' :Z', ''), ''), '+0000'),
                    '%Y-%m-%d %H:%M:%S%z')
           END AS published_at
    FROM scraped_variants
)
