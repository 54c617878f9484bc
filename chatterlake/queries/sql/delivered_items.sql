-- The items that the stream leaves in an empty metrics store.
WITH seconds AS (
    SELECT batch_id, max(arrived_s) AS window_s FROM decoded_records GROUP BY batch_id
)
SELECT channel, window_s, sum(msg_count)::BIGINT AS msg_count, sum(round(sent_sum * 1e6)) / 1e6 AS sent_sum,
    max_by(avg_sentiment, batch_id) AS avg_sentiment, max_by(top_emote, batch_id) AS top_emote,
    NULL::VARCHAR AS channel_name, NULL::INT AS viewers, NULL::VARCHAR AS game, window_s + 1800 AS expire_at
FROM batch_chat_metrics JOIN seconds USING (batch_id)
GROUP BY channel, window_s
UNION ALL
SELECT '#viewers#' || channel, window_s, NULL, NULL, NULL, NULL, channel, max_by(viewers, batch_id),
    max_by(game, batch_id), window_s + 1800
FROM batch_latest_viewers JOIN seconds USING (batch_id)
GROUP BY channel, window_s
