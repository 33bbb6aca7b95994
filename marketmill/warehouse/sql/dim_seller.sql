SELECT * FROM keyed_sellers
