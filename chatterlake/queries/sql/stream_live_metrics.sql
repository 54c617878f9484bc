SELECT * FROM metrics_store ANTI JOIN delivered_items USING (channel, window_s)
UNION ALL
SELECT * FROM delivered_items WHERE msg_count IS NULL
UNION ALL
SELECT channel, window_s, d.msg_count + coalesce(m.msg_count, 0), round(d.sent_sum + coalesce(m.sent_sum, 0), 6),
    d.avg_sentiment, d.top_emote, m.channel_name, m.viewers, m.game, d.expire_at
FROM delivered_items d LEFT JOIN metrics_store m USING (channel, window_s)
WHERE d.msg_count IS NOT NULL
