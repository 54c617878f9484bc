SELECT coalesce(nullif(channel, ''), 'unknown') AS channel, count(*) AS msg_count,
    sum(round(sentiment_score * 1e6)) / 1e6 AS sent_sum
FROM score_chat_files
GROUP BY ALL
