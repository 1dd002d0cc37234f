WITH monthly AS (
    SELECT shop_id, product_id, month_start, sum(sold)::BIGINT AS units_sold FROM daily GROUP BY ALL
)
SELECT this.*, month_ago.units_sold AS previous_month_units, year_ago.units_sold AS previous_year_units,
       this.units_sold / nullif(month_ago.units_sold, 0) AS month_ratio,
       this.units_sold / nullif(year_ago.units_sold, 0) AS year_ratio
FROM monthly this
LEFT JOIN monthly month_ago ON month_ago.shop_id = this.shop_id AND month_ago.product_id = this.product_id
    AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly year_ago ON year_ago.shop_id = this.shop_id AND year_ago.product_id = this.product_id
    AND year_ago.month_start = this.month_start - INTERVAL 1 YEAR
