-- One heartbeat per channel and sample time.
SELECT channel, ts, dt, viewer_count, nullif(game, '') AS game_name
FROM silver_viewers
WHERE channel IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel, ts ORDER BY viewer_count DESC, game DESC) = 1
