WITH RECURSIVE links AS (
    SELECT [shop_id, product_id] AS member, [other_shop_id, other_product_id] AS other FROM similar_titles
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.member, links.other FROM reachable JOIN links ON links.member = reachable.other
)
SELECT member[1] AS shop_id, member[2] AS product_id, min(other)[1] AS leader_shop_id,
       min(other)[2] AS leader_product_id, count(*) AS group_size
FROM reachable GROUP BY member
