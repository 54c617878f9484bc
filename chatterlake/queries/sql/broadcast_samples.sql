-- One viewer count per broadcast and sample time.
SELECT channel, started_at, ts, max(viewer_count) AS viewers
FROM silver_viewers
WHERE channel IS NOT NULL AND ts IS NOT NULL AND started_at <> ''
GROUP BY ALL
