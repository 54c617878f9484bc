WITH buckets AS (
    SELECT channel_key, floor(ts / 15)::BIGINT * 15 AS bucket_s, count(*) AS messages,
        count(DISTINCT user_key) AS chatters,
        round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment
    FROM fact_message
    WHERE channel_key > 0 AND ts IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT b.channel_key, bucket_s, messages, count(m.ts) / 20 AS baseline, chatters, avg_sentiment
FROM buckets b LEFT JOIN fact_message m ON m.channel_key = b.channel_key AND ts >= bucket_s - 300 AND ts < bucket_s
GROUP BY b.channel_key, bucket_s, messages, chatters, avg_sentiment
HAVING 20 * messages >= 3 * count(m.ts)
