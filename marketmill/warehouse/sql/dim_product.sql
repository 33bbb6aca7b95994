SELECT * FROM keyed_products
