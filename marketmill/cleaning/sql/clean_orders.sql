SELECT * FROM typed_orders
