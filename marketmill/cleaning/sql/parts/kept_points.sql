-- The distinct coordinate samples inside the country.
SELECT DISTINCT * REPLACE (printf('%05d', geolocation_zip_code_prefix) AS geolocation_zip_code_prefix)
FROM known_points
WHERE geolocation_lat BETWEEN -33.8 AND 5.3 AND geolocation_lng BETWEEN -73.9 AND -34.8
