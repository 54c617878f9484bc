SELECT count(*) FILTER (msg_type IN ('chat', 'cheer')) AS messages,
    count(DISTINCT [user_key]) AS unique_users,
    count(DISTINCT (room_id, channel)) FILTER (room_id > 0) AS channels,
    count(DISTINCT [dt]) AS days,
    count(*) FILTER (msg_type = 'raid') AS raids,
    coalesce(sum(bits) FILTER (msg_type IN ('chat', 'cheer')), 0)::BIGINT AS cheer_bits
FROM merge_silver_increment
