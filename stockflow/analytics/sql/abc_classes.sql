SELECT * EXCLUDE shop_cents,
       CASE WHEN revenue_cents = 0 THEN 'C'
            WHEN (cumulative_cents - revenue_cents) * 100 < shop_cents * 80 THEN 'A'
            WHEN (cumulative_cents - revenue_cents) * 100 < shop_cents * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS revenue_rank,
           (sum(revenue_cents) OVER ranking)::BIGINT AS cumulative_cents,
           sum(revenue_cents) OVER (PARTITION BY shop_id) AS shop_cents
    FROM (
        SELECT shop_id, product_id, sum(total_sales * coalesce(cents, 0)::BIGINT)::BIGINT AS revenue_cents
        FROM totals GROUP BY ALL
    )
    WINDOW ranking AS (PARTITION BY shop_id ORDER BY revenue_cents DESC, product_id)
)
