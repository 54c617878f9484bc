-- Every archived line with its feed, its typed fields and its status.
WITH routed AS (
    SELECT file_path, line_text, try_cast(line_text AS JSON) AS doc,
        CASE WHEN regexp_full_match(file_path, '(.*/)?chat_[^/]*[.]jsonl') THEN 'chat'
            WHEN regexp_full_match(file_path, '(data/|_inbox/partner-[^/]*/data/)?viewers_[^/]*[.]jsonl')
                AND parse_filename(file_path) <> 'viewers_demo.jsonl' THEN 'viewers'
            ELSE 'ignored' END AS feed
    FROM landing_lines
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
    FROM routed
)
SELECT * EXCLUDE (doc),
    CASE WHEN feed = 'ignored' THEN NULL
        WHEN regexp_full_match(line_text, '[\s\v\x85\p{Z}]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN feed = 'chat' AND (
            (ts IS NULL AND json_type(doc, 'ts') <> 'NULL')
            OR (channel IS NULL AND json_type(doc, 'channel') <> 'NULL')
            OR (room_id IS NULL AND json_type(doc, 'room_id') <> 'NULL')
            OR (msg_type IS NULL AND json_type(doc, 'msg_type') <> 'NULL')
            OR (user_id IS NULL AND json_type(doc, 'user_id') <> 'NULL')
            OR (display_name IS NULL AND json_type(doc, 'display_name') <> 'NULL')
            OR (text IS NULL AND json_type(doc, 'text') <> 'NULL')
            OR (emotes IS NULL AND json_type(doc, 'emotes') <> 'NULL')
            OR (is_sub IS NULL AND json_type(doc, 'is_sub') <> 'NULL')
            OR (is_mod IS NULL AND json_type(doc, 'is_mod') <> 'NULL')
            OR (bits IS NULL AND json_type(doc, 'bits') <> 'NULL')
        ) THEN 'mistyped'
        WHEN feed = 'viewers' AND (
            (ts IS NULL AND json_type(doc, 'ts') <> 'NULL')
            OR (channel IS NULL AND json_type(doc, 'channel') <> 'NULL')
            OR (viewer_count IS NULL AND json_type(doc, 'viewer_count') <> 'NULL')
            OR (game IS NULL AND json_type(doc, 'game') <> 'NULL')
            OR (title IS NULL AND json_type(doc, 'title') <> 'NULL')
            OR (started_at IS NULL AND json_type(doc, 'started_at') <> 'NULL')
        ) THEN 'mistyped'
        ELSE 'good' END AS status
FROM typed
