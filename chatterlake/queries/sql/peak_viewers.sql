SELECT channel, viewer_count AS peak_viewers, CASE WHEN channel IS NOT NULL THEN game END AS top_game
FROM silver_viewers
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY viewer_count DESC, ts DESC, game DESC) = 1
