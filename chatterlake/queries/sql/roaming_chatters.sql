WITH user_days AS (
    SELECT user_key, date_key, count(DISTINCT channel_key) AS rooms, count(*) AS written
    FROM room_messages
    WHERE user_key IS NOT NULL AND date_key IS NOT NULL
    GROUP BY ALL
)
SELECT user_key, sum(written)::BIGINT AS messages, count(*) AS active_days,
    count(*) FILTER (rooms >= 5) AS roaming_days, max(rooms) AS peak_rooms
FROM user_days
GROUP BY user_key
HAVING roaming_days > 0
