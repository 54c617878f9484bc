SELECT channel_name AS channel, count(*) AS messages, count(DISTINCT user_key) AS dau,
    round(1000 * count(*) FILTER (is_sub) / count(*)) / 10 AS sub_pct,
    round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment
FROM fact_message JOIN dim_channel USING (channel_key)
GROUP BY ALL
