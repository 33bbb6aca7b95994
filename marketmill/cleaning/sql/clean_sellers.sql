SELECT * FROM typed_sellers
