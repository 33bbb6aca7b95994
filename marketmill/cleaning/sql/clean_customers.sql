SELECT * FROM typed_customers
