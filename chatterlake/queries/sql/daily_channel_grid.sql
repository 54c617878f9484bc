WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT dt) FROM daily_trend)) AS dt, channel, 0 AS messages
    FROM (SELECT DISTINCT channel FROM daily_trend)
)
SELECT dt, channel, max(messages) AS messages
FROM (FROM grid UNION ALL BY NAME FROM daily_trend)
GROUP BY ALL
