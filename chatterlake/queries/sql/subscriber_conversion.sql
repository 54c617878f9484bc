WITH starts AS (
    SELECT channel_key, user_key, min(ts) AS since
    FROM room_messages
    WHERE user_key IS NOT NULL AND ts IS NOT NULL AND NOT is_sub
    GROUP BY ALL
), waits AS (
    SELECT channel_key, min(ts - since) FILTER (event_type = 'sub' AND ts > since) AS wait
    FROM starts LEFT JOIN fact_event USING (channel_key, user_key)
    GROUP BY channel_key, user_key
)
SELECT channel_key, count(*) AS prospects, count(wait) AS converted, count(wait) / count(*) AS conversion_rate,
    median(wait) AS median_wait_s
FROM waits
GROUP BY channel_key
