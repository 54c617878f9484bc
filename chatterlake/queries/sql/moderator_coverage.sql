WITH timed AS (
    SELECT *, floor(ts / 60) AS minute FROM room_messages WHERE ts IS NOT NULL
), judged AS (
    SELECT *, EXISTS (
        FROM timed o WHERE o.is_mod AND o.channel_key = m.channel_key AND m.minute - o.minute BETWEEN 0 AND 10
    ) AS watched
    FROM timed m
)
SELECT channel_key, date_key, count(*) AS messages, count(*) FILTER (is_mod) AS mod_messages,
    count(*) FILTER (watched) AS covered_messages, covered_messages / messages AS coverage
FROM judged
GROUP BY channel_key, date_key
