SELECT * FROM typed_products
