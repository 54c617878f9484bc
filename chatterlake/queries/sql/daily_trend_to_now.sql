WITH batch_days AS (
    SELECT date_key::VARCHAR AS dt, channel_name AS channel, count(*) AS counted,
        sum(round(sentiment_score * 1e6)) AS mood, max(ts) AS last_ts
    FROM fact_message JOIN dim_channel USING (channel_key)
    GROUP BY ALL
), live_seconds AS (
    SELECT (DATE '1970-01-01' + floor(window_s / 86400)::INT)::VARCHAR AS dt, channel, window_s, msg_count, sent_sum
    FROM metrics_store
    WHERE NOT starts_with(channel, '#viewers#') AND msg_count > 0
), layers AS (
    SELECT dt, channel, counted, mood, 'batch' AS source FROM batch_days
    UNION ALL
    SELECT dt, channel, msg_count, coalesce(round(sent_sum * 1e6), 0), 'live'
    FROM live_seconds LEFT JOIN batch_days USING (dt, channel)
    WHERE last_ts IS NULL OR window_s > last_ts
)
SELECT dt, channel, sum(counted)::BIGINT AS messages, round(sum(mood) / (1000 * messages)) / 1000 AS avg_sentiment,
    CASE WHEN count(DISTINCT source) > 1 THEN 'both' ELSE max(source) END AS layer
FROM layers
GROUP BY dt, channel
