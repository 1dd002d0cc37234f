SELECT * FROM similar_titles WHERE (shop_id, product_id) < (other_shop_id, other_product_id)
