-- One place per ZIP prefix.
SELECT
    geolocation_zip_code_prefix,
    median(geolocation_lat) AS geolocation_lat,
    median(geolocation_lng) AS geolocation_lng,
    first(folded ORDER BY city_votes DESC, folded) AS geolocation_city,
    first(geolocation_state ORDER BY state_votes DESC, geolocation_state) AS geolocation_state
FROM (
    SELECT
        *,
        count(folded) OVER (PARTITION BY geolocation_zip_code_prefix, folded) AS city_votes,
        count(geolocation_state) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_state) AS state_votes
    FROM kept_points
    LEFT JOIN folded_texts ON spelling = geolocation_city
)
GROUP BY geolocation_zip_code_prefix
