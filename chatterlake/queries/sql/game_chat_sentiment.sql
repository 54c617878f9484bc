SELECT CASE WHEN c.ts - s.ts <= 300 THEN s.game_name END AS game_name, count(*) AS messages,
    count(DISTINCT user_key) AS chatters,
    round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment
FROM silver_chat c ASOF LEFT JOIN channel_samples s ON s.channel = c.channel AND c.ts >= s.ts
WHERE msg_type IN ('chat', 'cheer')
GROUP BY 1
