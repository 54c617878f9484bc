WITH flagged AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY channel, user_id ORDER BY ts) > 300, true) AS opens
    FROM decoded_records
    WHERE kind = 'chat' AND ts IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY channel, user_id ORDER BY ts) AS session_no FROM flagged
)
SELECT channel, left(sha256('chat-salt:' || user_id), 12) AS user_key, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS records
FROM numbered
GROUP BY channel, user_id, session_no
