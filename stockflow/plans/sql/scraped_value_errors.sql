SELECT row_seq, column_name, shop_id, snapshot_timestamp, raw_value, column_name LIKE '%price%' AS is_fatal
FROM (
    UNPIVOT scraped_variants ON COLUMNS(* EXCLUDE (row_seq, shop_id, snapshot_timestamp))
    INTO NAME column_name VALUE raw_value
)
ANTI JOIN (
    UNPIVOT (SELECT row_seq, COLUMNS(* EXCLUDE row_seq)::VARCHAR FROM typed_scraped)
    ON COLUMNS(* EXCLUDE row_seq) INTO NAME column_name VALUE typed_value
) USING (row_seq, column_name)
