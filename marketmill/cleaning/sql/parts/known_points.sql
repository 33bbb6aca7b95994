-- NaN is null.
SELECT * REPLACE (
    CASE WHEN NOT isnan(geolocation_lat) THEN geolocation_lat END AS geolocation_lat,
    CASE WHEN NOT isnan(geolocation_lng) THEN geolocation_lng END AS geolocation_lng
)
FROM raw_geolocation
