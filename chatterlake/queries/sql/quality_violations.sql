WITH offending(table_name, column_name, test, bad_value) AS (
    SELECT 'dim_channel', 'channel_key', 'unique', channel_key::VARCHAR
    FROM dim_channel WHERE channel_key IS NOT NULL QUALIFY count(*) OVER (PARTITION BY channel_key) > 1
    UNION ALL SELECT 'dim_user', 'user_key', 'unique', user_key
    FROM dim_user WHERE user_key IS NOT NULL QUALIFY count(*) OVER (PARTITION BY user_key) > 1
    UNION ALL SELECT 'dim_channel', 'channel_key', 'not_null', NULL FROM dim_channel WHERE channel_key IS NULL
    UNION ALL SELECT 'dim_user', 'user_key', 'not_null', NULL FROM dim_user WHERE user_key IS NULL
    UNION ALL SELECT 'fact_message', 'channel_key', 'not_null', NULL FROM fact_message WHERE channel_key IS NULL
    UNION ALL SELECT 'fact_message', 'channel_key', 'relationships', channel_key::VARCHAR
    FROM fact_message ANTI JOIN dim_channel USING (channel_key) WHERE channel_key IS NOT NULL
    UNION ALL SELECT 'fact_event', 'channel_key', 'relationships', channel_key::VARCHAR
    FROM fact_event ANTI JOIN dim_channel USING (channel_key) WHERE channel_key IS NOT NULL
    UNION ALL SELECT 'fact_message', 'user_key', 'relationships', user_key
    FROM fact_message ANTI JOIN dim_user USING (user_key) WHERE user_key IS NOT NULL
)
SELECT *, count(*) AS row_count FROM offending GROUP BY ALL
