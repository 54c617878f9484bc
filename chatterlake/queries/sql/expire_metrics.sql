SELECT * FROM metrics_store WHERE expire_at IS NULL OR expire_at > (SELECT max(window_s) FROM metrics_store)
