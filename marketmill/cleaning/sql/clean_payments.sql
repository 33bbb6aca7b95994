SELECT * FROM typed_payments
