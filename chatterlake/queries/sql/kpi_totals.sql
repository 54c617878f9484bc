SELECT (SELECT count(*) FROM fact_message) AS messages, count(*) AS unique_users,
    (SELECT count(*) FROM dim_channel) AS channels, (SELECT count(*) FROM dim_date) AS days,
    (SELECT count(*) FILTER (event_type = 'raid') FROM fact_event) AS raids,
    coalesce((SELECT sum(bits) FROM fact_message), 0)::BIGINT AS cheer_bits
FROM dim_user
