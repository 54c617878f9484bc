SELECT channel, floor(ts / 60)::BIGINT * 60 AS minute_s, count(msg_type) AS messages,
    count(DISTINCT user_key) AS chatters, max(viewer_count) AS viewers,
    100 * messages / nullif(viewers, 0) AS messages_per_100
FROM (SELECT * FROM clean_chat WHERE msg_type IN ('chat', 'cheer') UNION ALL BY NAME SELECT * FROM silver_viewers)
WHERE channel IS NOT NULL AND ts IS NOT NULL
GROUP BY channel, minute_s
