SELECT * FROM product_item
