SELECT file_path, count(*) AS row_count, sum(round(sentiment_score * 1e6)) / 1e6 AS sent_sum, max(ts) AS last_ts
FROM score_chat_files
GROUP BY file_path
