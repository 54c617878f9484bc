SELECT dt, room_id AS channel_key, count(*) AS messages, count(DISTINCT user_key) AS chatters,
    count(*) FILTER (is_sub) AS sub_messages,
    round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment,
    dt IN (SELECT dt FROM merge_silver_increment WHERE outcome <> 'kept' AND dt IS NOT NULL) AS refreshed
FROM merge_silver_increment
WHERE msg_type IN ('chat', 'cheer') AND room_id > 0 AND dt IS NOT NULL
GROUP BY dt, room_id
