WITH shipments AS (
    SELECT order_id, seller_id, customer_zip_code_prefix, delivery_duration_days, is_late, sum(freight_value) AS freight
    FROM sold_units
    WHERE order_status = 'delivered'
    GROUP BY ALL
),
-- Each place as a point on the unit sphere. The chord between two points gives their arc.
places AS (
    SELECT zip, [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] AS point
    FROM (
        SELECT geolocation_zip_code_prefix, radians(geolocation_lat), radians(geolocation_lng) FROM typed_geolocation
    ) AS angles(zip, lat, lng)
),
routes AS (
    SELECT shipments.*, 2 * 6371 * asin(list_distance(origin.point, destination.point) / 2) AS km
    FROM shipments
    LEFT JOIN typed_sellers USING (seller_id)
    LEFT JOIN places AS origin ON origin.zip = seller_zip_code_prefix
    LEFT JOIN places AS destination ON destination.zip = customer_zip_code_prefix
)
SELECT
    (floor(km / 250) * 250)::INTEGER AS band_km,
    count(*) AS shipments,
    avg(km) AS average_distance_km,
    avg(freight) AS average_freight,
    avg(delivery_duration_days) AS average_delivery_days,
    avg(is_late::INTEGER) AS late_delivery_rate
FROM routes
GROUP BY ALL
