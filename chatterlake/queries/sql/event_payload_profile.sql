WITH objects AS (
    SELECT msg_type, ts, try_cast(event_info AS JSON) AS doc FROM chat_raw
), entries AS (
    SELECT *, unnest(list_distinct(json_keys(doc))) AS payload_key FROM objects WHERE json_type(doc) = 'OBJECT'
), typed AS (
    SELECT *, lower(json_type(doc, '/' || replace(replace(payload_key, '~', '~0'), '/', '~1'))) AS kind FROM entries
)
SELECT msg_type, payload_key,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('double', 'bigint', 'ubigint') THEN 'number' ELSE kind END
        AS json_type,
    count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM typed
GROUP BY ALL
