SELECT * FROM product_details
