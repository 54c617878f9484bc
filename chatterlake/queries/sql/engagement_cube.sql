SELECT channel_key, dow, hr, count(*) AS messages, count(DISTINCT user_key) AS chatters,
    coalesce(sum(bits), 0)::BIGINT AS cheer_bits,
    round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment
FROM (SELECT *, dayofweek(date_key)::INT AS dow, (floor(ts / 3600) % 24 + 24)::INT % 24 AS hr FROM fact_message)
WHERE channel_key > 0 AND ts IS NOT NULL
GROUP BY CUBE (channel_key, dow, hr)
HAVING count(*) > 0
