WITH RECURSIVE traces AS (
    SELECT shop_id, {'product_id': product_id, 'variant_title': variant_title} AS member,
           list((snapshot_timestamp, variant_qty) ORDER BY snapshot_timestamp) AS trace
    FROM stock
    GROUP BY shop_id, product_id, variant_title, date_trunc('month', snapshot_timestamp)
    HAVING count(DISTINCT variant_qty) >= 5
),
links AS (
    SELECT DISTINCT shop_id, one.member, two.member AS other
    FROM traces one JOIN traces two USING (shop_id, trace)
    WHERE one.member <> two.member
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT links.shop_id, reachable.member, links.other
    FROM reachable JOIN links ON links.shop_id = reachable.shop_id AND links.member = reachable.other
)
SELECT shop_id, member.product_id, member.variant_title, leader.product_id AS leader_product_id,
       leader.variant_title AS leader_variant_title, group_size
FROM (SELECT shop_id, member, min(other) AS leader, count(*) AS group_size FROM reachable GROUP BY ALL)
