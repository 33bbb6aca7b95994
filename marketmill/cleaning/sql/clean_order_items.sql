SELECT * FROM typed_items
