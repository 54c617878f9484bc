SELECT date_key::VARCHAR AS dt, channel_name AS channel, count(*) AS messages,
    round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment
FROM fact_message JOIN dim_channel USING (channel_key)
GROUP BY ALL
