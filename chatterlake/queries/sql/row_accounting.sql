WITH stages AS (
    SELECT DATE '1970-01-01' + floor(ts / 86400)::INT AS dt, text, msg_type, false AS kept FROM chat_raw
    UNION ALL SELECT dt, text, msg_type, true FROM clean_chat
)
SELECT dt, count(*) FILTER (NOT kept) AS raw_rows, count(*) FILTER (text IS NULL) AS null_text,
    raw_rows - null_text - count(*) FILTER (kept) AS duplicates,
    count(*) FILTER (kept AND msg_type IS NULL) AS untyped,
    count(*) FILTER (kept AND msg_type IN ('chat', 'cheer')) AS messages,
    count(*) FILTER (kept AND msg_type NOT IN ('chat', 'cheer')) AS events
FROM stages
GROUP BY dt
