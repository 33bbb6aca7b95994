SELECT zip_keys.*, city, state, latitude, longitude, zip IS NOT NULL AS has_coordinates
FROM zip_keys
LEFT JOIN typed_geolocation AS places(zip, latitude, longitude, city, state) ON zip = zip_code_prefix
