SELECT channel, (arrived_s // 15 - back) * 15 AS window_start, count(*) AS messages, count(*) / 300 AS rate,
    round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment
FROM (SELECT *, unnest(range(20)) AS back FROM scored_records)
GROUP BY ALL
