WITH steps AS (
    SELECT
        order_id,
        customer_id,
        unnest(['order_created', 'order_approved', 'order_shipped', 'order_delivered', 'review_submitted'])
            AS event_type,
        strftime(unnest([
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
            review_answer_timestamp
        ]), '%Y-%m-%dT%H:%M:%S') AS event_time,
        array_to_string([
            CASE
                WHEN unicode(c) < 127 THEN c
                WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
            END
            FOR c IN regexp_extract_all(to_json(order_id)::VARCHAR, '(?s).')
        ], '') AS order_json,
        array_to_string([
            CASE
                WHEN unicode(c) < 127 THEN c
                WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
            END
            FOR c IN regexp_extract_all(to_json(customer_id)::VARCHAR, '(?s).')
        ], '') AS customer_json
    FROM typed_orders
    LEFT JOIN typed_reviews USING (order_id)
    WHERE length(order_id) BETWEEN 1 AND 128 AND length(customer_id) BETWEEN 1 AND 128
),
hashed AS (
    SELECT
        *,
        sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(printf(
            '{"customer_id":%s,"event_type":"%s","order_id":%s,"schema_version":1,'
                || '"timestamp":"%s","timestamp_basis":"source_local"}',
            customer_json, event_type, order_json, event_time
        ))) AS digest
    FROM steps
    WHERE event_time IS NOT NULL
)
SELECT
    order_id,
    event_type,
    concat_ws(
        '-', digest[1:8], digest[9:12], '5' || digest[14:16],
        printf('%x', 8 + ('0x' || digest[17])::INTEGER % 4) || digest[18:20], digest[21:32]
    ) AS event_id,
    customer_id,
    event_time,
    encode(order_id) AS message_key,
    printf('{"customer_id": %s, "event_id": "%s", "event_type": "%s", ', customer_json, event_id, event_type)
        || printf('"order_id": %s, "schema_version": 1, "timestamp": "%s", ', order_json, event_time)
        || '"timestamp_basis": "source_local"}' AS payload
FROM hashed
