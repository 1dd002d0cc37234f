SELECT shop_id, product_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM stock_history WHERE product_id IS NOT NULL
GROUP BY shop_id, product_id
QUALIFY estimated_rows >= 0.0045 * total_rows
