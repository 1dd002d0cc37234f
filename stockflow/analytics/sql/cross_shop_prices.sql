WITH offers AS (
    SELECT trim(regexp_replace(lower(product_title_he), '[\s\v\x85\pZ]+', ' ', 'g')) AS title_key,
           variant_currency, shop_id, min(variant_price) AS price
    FROM (SELECT * FROM stock_history QUALIFY snapshot_timestamp = max(snapshot_timestamp) OVER (PARTITION BY shop_id))
    WHERE variant_price > 0 AND variant_currency IS NOT NULL AND title_key <> ''
    GROUP BY ALL
)
SELECT *, count(*) OVER good AS shop_count, median(price) OVER good AS median_price,
       rank() OVER (good ORDER BY price) AS price_rank
FROM offers
WINDOW good AS (PARTITION BY title_key, variant_currency)
QUALIFY shop_count > 1
