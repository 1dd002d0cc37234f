SELECT shop_id, product_id, variant_title, total_sales, total_added, opening_qty, variant_qty FROM totals
