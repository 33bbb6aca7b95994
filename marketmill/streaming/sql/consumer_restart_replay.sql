WITH totals AS (
    SELECT
        count(*) - count(reason) AS valid,
        count(reason) AS invalid,
        count(DISTINCT event_id) FILTER (reason IS NULL) AS stored_events,
        count(DISTINCT (topic, partition_id, offset_id)) FILTER (reason IS NOT NULL) AS stored_rejects
    FROM judged_messages
)
SELECT
    unnest(['first', 'restart', 'replay']) AS run_name,
    unnest([stored_events, 0, 0]) AS inserted,
    unnest([valid - stored_events, 0, valid]) AS duplicate,
    unnest([invalid, 0, invalid]) AS rejected,
    stored_events,
    stored_rejects
FROM totals
