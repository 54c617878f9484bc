WITH lasting AS (
    SELECT *, lead(ts) OVER (PARTITION BY channel ORDER BY ts) - ts AS step,
        CASE WHEN step <= 300 THEN step ELSE 60 END AS seconds
    FROM channel_samples
)
SELECT dt, game_name, count(DISTINCT channel) AS channels, sum(seconds) / 3600 AS stream_hours,
    sum(seconds * viewer_count) / 3600 AS watch_hours
FROM lasting
GROUP BY ALL
