WITH flagged AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY channel_key, user_key ORDER BY ts) > 1800, true) AS opens
    FROM room_messages
    WHERE ts IS NOT NULL AND user_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY channel_key, user_key ORDER BY ts) AS session_no FROM flagged
)
SELECT channel_key, user_key, session_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages,
    coalesce(sum(bits), 0)::BIGINT AS cheer_bits
FROM numbered
GROUP BY ALL
