SELECT max(window_s) AS latest,
    coalesce((SELECT max(window_s) FROM metrics_store) - max(window_s) > 30, true) AS is_stale
FROM recent_metrics
