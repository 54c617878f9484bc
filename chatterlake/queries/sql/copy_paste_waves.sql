WITH flagged AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY channel_key, phrase ORDER BY ts) > 30, true) AS opens
    FROM (
        SELECT *, translate(
            trim(regexp_replace(text, '[\s\v]+', ' ', 'g'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS phrase
        FROM room_messages
    )
    WHERE ts IS NOT NULL AND user_key IS NOT NULL AND phrase <> ''
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY channel_key, phrase ORDER BY ts) AS session_no FROM flagged
)
SELECT channel_key, phrase, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages,
    count(DISTINCT user_key) AS chatters
FROM numbered
GROUP BY channel_key, phrase, session_no
HAVING chatters >= 3
