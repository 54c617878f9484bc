-- Every stream record with its typed fields and its kind.
WITH documents AS (
    SELECT seq, batch_id, floor(epoch(arrived_at))::BIGINT AS arrived_s,
        try_cast(try(decode(from_base64(payload))) AS JSON) AS doc
    FROM stream_records
), typed AS (
    SELECT *,
        CASE WHEN json_type(doc, 'ts') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'ts' AS DOUBLE) END AS ts,
        CASE WHEN json_type(doc, 'channel') IN ('VARCHAR') THEN doc ->> 'channel' END AS channel,
        CASE WHEN json_type(doc, 'room_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'room_id' AS BIGINT) END AS room_id,
        CASE WHEN json_type(doc, 'msg_type') IN ('VARCHAR') THEN doc ->> 'msg_type' END AS msg_type,
        CASE WHEN json_type(doc, 'user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> 'user_id' END AS user_id,
        CASE WHEN json_type(doc, 'display_name') IN ('VARCHAR') THEN doc ->> 'display_name' END AS display_name,
        CASE WHEN json_type(doc, 'text') IN ('VARCHAR') THEN doc ->> 'text' END AS text,
        CASE WHEN json_type(doc, 'emotes') IN ('VARCHAR') THEN doc ->> 'emotes' END AS emotes,
        CASE WHEN json_type(doc, 'is_sub') IN ('BOOLEAN') THEN try_cast(doc ->> 'is_sub' AS BOOLEAN) END AS is_sub,
        CASE WHEN json_type(doc, 'is_mod') IN ('BOOLEAN') THEN try_cast(doc ->> 'is_mod' AS BOOLEAN) END AS is_mod,
        CASE WHEN json_type(doc, 'bits') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'bits' AS INT) END AS bits,
        nullif((doc -> 'event_info')::VARCHAR, 'null') AS event_info,
        CASE WHEN json_type(doc, 'viewer_count') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'viewer_count' AS INT) END AS viewer_count,
        CASE WHEN json_type(doc, 'game') IN ('VARCHAR') THEN doc ->> 'game' END AS game,
        CASE WHEN json_type(doc, 'title') IN ('VARCHAR') THEN doc ->> 'title' END AS title,
        CASE WHEN json_type(doc, 'started_at') IN ('VARCHAR') THEN doc ->> 'started_at' END AS started_at
    FROM documents
)
SELECT * EXCLUDE (doc) REPLACE (coalesce(nullif(channel, ''), 'unknown') AS channel),
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'rejected'
        WHEN json_type(doc, 'viewer_count') IS NULL OR msg_type <> '' THEN 'chat'
        WHEN viewer_count IS NULL THEN 'rejected'
        ELSE 'heartbeat' END AS kind
FROM typed
