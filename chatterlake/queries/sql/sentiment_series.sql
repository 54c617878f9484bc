SELECT tab, bucket_s,
    coalesce(round(sum(round(avg_sentiment * 1e6) * msg_count) / nullif(1000 * sum(msg_count), 0)) / 1000, 0) AS sentiment
FROM tab_rows
GROUP BY tab, bucket_s
QUALIFY bucket_s < max(bucket_s) OVER (PARTITION BY tab)
