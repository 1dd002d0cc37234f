WITH tagged AS (
    SELECT shop_id, product_id, list_distinct([tag FOR tag IN max_by(tags_list, place) IF tag <> '']) AS tags
    FROM sightings GROUP BY shop_id, product_id
)
SELECT shop_id, tag, count(*) AS products, count(*) FILTER (units > 0) AS selling_products,
       sum(units)::BIGINT AS units_sold
FROM (SELECT shop_id, product_id, unnest(if(len(tags) > 0, tags, [''])) AS tag FROM tagged)
JOIN (SELECT shop_id, product_id, sum(sold) AS units FROM moves GROUP BY ALL) USING (shop_id, product_id)
GROUP BY ALL
