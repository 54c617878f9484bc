WITH sightings AS (
    SELECT user_key, ever_sub AS is_sub, first_seen AS dt, true AS is_old FROM dim_user
    UNION ALL SELECT user_key, is_sub, dt, false FROM silver_increment
)
SELECT user_key, bool_or(is_sub) AS ever_sub, min(dt) AS first_seen,
    CASE WHEN NOT bool_or(is_old) THEN 'inserted'
        WHEN ever_sub IS DISTINCT FROM (bool_or(is_sub) FILTER (is_old))
            OR first_seen IS DISTINCT FROM (min(dt) FILTER (is_old)) THEN 'updated'
        ELSE 'kept' END AS outcome
FROM sightings
GROUP BY user_key
