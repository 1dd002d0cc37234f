WITH states AS (
    SELECT DISTINCT shop_id, product_id, snapshot_timestamp,
           max_by(product_handle, (snapshot_timestamp, row_seq)) OVER so_far AS product_handle,
           max_by(product_title_he, (snapshot_timestamp, row_seq)) OVER so_far AS product_title_he,
           max_by(tags, (snapshot_timestamp, row_seq)) OVER so_far AS tags
    FROM stock_history
    WHERE product_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY shop_id, product_id ORDER BY snapshot_timestamp)
),
starts AS (
    SELECT * FROM states
    QUALIFY [product_handle, product_title_he, tags] IS DISTINCT FROM
            lag([product_handle, product_title_he, tags]) OVER (
                PARTITION BY shop_id, product_id ORDER BY snapshot_timestamp
            )
)
SELECT shop_id, product_id, (row_number() OVER versions)::INT AS version_no, snapshot_timestamp AS valid_from,
       lead(snapshot_timestamp) OVER versions AS valid_to, product_handle, product_title_he, tags
FROM starts
WINDOW versions AS (PARTITION BY shop_id, product_id ORDER BY snapshot_timestamp)
