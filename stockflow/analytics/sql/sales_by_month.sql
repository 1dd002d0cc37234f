SELECT shop_id, product_id, variant_title, type, time_dimension, qty_sold_total FROM calendar WHERE type = 'Month'
