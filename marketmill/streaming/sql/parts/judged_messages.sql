-- Every message with its fields and the first rule that it breaks, if any.
WITH decoded AS (
    SELECT *, try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text::JSON END AS body FROM order_messages
),
fields AS (
    SELECT
        *,
        CASE json_type(body, 'event_id') WHEN 'VARCHAR' THEN body ->> 'event_id' END AS event_id,
        CASE json_type(body, 'event_type') WHEN 'VARCHAR' THEN body ->> 'event_type' END AS event_type,
        CASE json_type(body, 'order_id') WHEN 'VARCHAR' THEN body ->> 'order_id' END AS order_id,
        CASE json_type(body, 'customer_id') WHEN 'VARCHAR' THEN body ->> 'customer_id' END AS customer_id,
        CASE json_type(body, 'timestamp') WHEN 'VARCHAR' THEN body ->> 'timestamp' END AS stamp,
        try_cast(regexp_extract(stamp, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)
            AS occurred_at
    FROM decoded
),
escaped AS (
    SELECT
        *,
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
    FROM fields
)
SELECT
    *,
    sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(printf(
        '{"customer_id":%s,"event_type":"%s","order_id":%s,"schema_version":1,'
            || '"timestamp":"%s","timestamp_basis":"source_local"}',
        customer_json, event_type, order_json, stamp
    ))) AS digest,
    CASE
        WHEN body IS NULL THEN 'json'
        WHEN list_sort(json_keys(body))
            != ['customer_id', 'event_id', 'event_type', 'order_id', 'schema_version', 'timestamp', 'timestamp_basis']
            THEN 'fields'
        WHEN (body -> 'schema_version')::VARCHAR != '1' THEN 'version'
        WHEN (
            event_type IN ('order_created', 'order_approved', 'order_shipped', 'order_delivered', 'review_submitted')
            AND (body ->> 'timestamp_basis') = 'source_local'
        ) IS NOT TRUE THEN 'type'
        WHEN len([x FOR x IN [order_id, customer_id, event_id, stamp] IF length(x) BETWEEN 1 AND 128]) < 4 THEN 'value'
        WHEN occurred_at IS NULL THEN 'timestamp'
        WHEN event_id != concat_ws(
            '-', digest[1:8], digest[9:12], '5' || digest[14:16],
            printf('%x', 8 + ('0x' || digest[17])::INTEGER % 4) || digest[18:20], digest[21:32]
        ) THEN 'id'
        WHEN message_key IS DISTINCT FROM encode(order_id) THEN 'key'
    END AS reason
FROM escaped
