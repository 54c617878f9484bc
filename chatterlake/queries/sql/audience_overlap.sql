WITH audiences AS (
    SELECT channel_key, user_key, count(*) OVER (PARTITION BY channel_key) AS size
    FROM room_messages
    WHERE user_key IS NOT NULL
    GROUP BY channel_key, user_key
)
SELECT a.channel_key AS channel_a, b.channel_key AS channel_b, count(*) AS shared_chatters, a.size AS chatters_a,
    b.size AS chatters_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_key = b.user_key AND a.channel_key < b.channel_key
GROUP BY a.channel_key, b.channel_key, a.size, b.size
HAVING count(*) >= 3
