WITH checks(table_name, column_name, test) AS (
    VALUES ('dim_channel', 'channel_key', 'unique'), ('dim_user', 'user_key', 'unique'),
        ('dim_channel', 'channel_key', 'not_null'), ('dim_user', 'user_key', 'not_null'),
        ('fact_message', 'channel_key', 'not_null'), ('fact_message', 'channel_key', 'relationships'),
        ('fact_event', 'channel_key', 'relationships'), ('fact_message', 'user_key', 'relationships')
)
SELECT table_name, column_name, test,
    CASE WHEN test = 'unique' THEN count(row_count) ELSE coalesce(sum(row_count), 0) END::BIGINT AS failures,
    failures = 0 AS passed
FROM checks LEFT JOIN quality_violations USING (table_name, column_name, test)
GROUP BY table_name, column_name, test
