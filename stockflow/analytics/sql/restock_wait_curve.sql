WITH episodes AS (
    SELECT shop_id, restocked_at, ceil(
               date_diff('minute', min(snapshot_timestamp), coalesce(restocked_at, max(snapshot_timestamp))) / 1440
           )::BIGINT AS wait_days
    FROM (
        SELECT *, min(if(variant_qty > 0, snapshot_timestamp, NULL)) OVER (
                      PARTITION BY shop_id, product_id, variant_title ORDER BY snapshot_timestamp DESC
                  ) AS restocked_at
        FROM moves
    )
    WHERE variant_qty <= 0
    GROUP BY shop_id, product_id, variant_title, restocked_at
    HAVING count(previous_qty) = count(*)
)
SELECT *, product(1 - restocked / at_risk) OVER (PARTITION BY shop_id ORDER BY wait_days) AS still_out_share
FROM (
    SELECT shop_id, wait_days, sum(count(*)) OVER (PARTITION BY shop_id ORDER BY wait_days DESC)::BIGINT AS at_risk,
           count(restocked_at) AS restocked, count(*) - count(restocked_at) AS unfinished
    FROM episodes GROUP BY shop_id, wait_days
)
