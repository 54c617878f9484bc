WITH visits AS (
    SELECT DISTINCT channel_key, user_key, date_key, min(date_key) OVER (PARTITION BY channel_key, user_key) AS first_day
    FROM room_messages
    WHERE user_key IS NOT NULL AND date_key IS NOT NULL
)
SELECT d.channel_key, d.date_key, count(*) FILTER (v.date_key = d.date_key) AS daily_chatters,
    count(DISTINCT user_key) AS weekly_chatters, count(*) FILTER (first_day = d.date_key) AS new_chatters
FROM (SELECT DISTINCT channel_key, date_key FROM visits) d
JOIN visits v ON v.channel_key = d.channel_key AND v.date_key BETWEEN d.date_key - 6 AND d.date_key
GROUP BY d.channel_key, d.date_key
