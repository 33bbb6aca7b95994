SELECT * FROM typed_geolocation
