SELECT channel, window_s, coalesce(msg_count, 0) AS msg_count, coalesce(avg_sentiment, 0) AS avg_sentiment,
    coalesce(top_emote, '') AS top_emote
FROM metrics_store
WHERE NOT starts_with(channel, '#viewers#') AND window_s >= (SELECT max(window_s) FROM metrics_store) - 300
