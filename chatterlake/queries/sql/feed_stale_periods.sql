WITH stamped AS (
    SELECT DISTINCT unnest([channel, NULL]) AS tab, window_s, (SELECT max(window_s) FROM metrics_store) AS now
    FROM metrics_store
    WHERE NOT starts_with(channel, '#viewers#')
)
SELECT tab, window_s + 31 AS stale_from,
    coalesce(lead(window_s) OVER (PARTITION BY tab ORDER BY window_s) - 1, now) AS stale_to,
    stale_to - stale_from + 1 AS stale_seconds, stale_to = now AS ongoing
FROM stamped
QUALIFY stale_seconds > 0
