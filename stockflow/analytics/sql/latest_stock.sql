SELECT shop_id, product_id, variant_title, first_seen, last_seen, variant_qty FROM totals
