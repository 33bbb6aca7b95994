SELECT
    printf('%05d', geolocation_zip_code_prefix) AS zip_code_prefix,
    count(*) AS point_count,
    count(*) - count(*) FILTER (geolocation_lat BETWEEN -33.8 AND 5.3 AND geolocation_lng BETWEEN -73.9 AND -34.8)
        AS discarded_count,
    discarded_count = point_count AS loses_all_points
FROM raw_geolocation
GROUP BY geolocation_zip_code_prefix
HAVING discarded_count > 0
