SELECT * FROM product_item WHERE prod_item_id IS NOT NULL AND purchase_value > 0
