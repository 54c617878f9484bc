WITH members AS (
    SELECT user_key, first_seen, count(*) OVER (PARTITION BY first_seen) AS cohort_size
    FROM dim_user
    WHERE user_key IS NOT NULL
)
SELECT first_seen AS cohort_date, (dt - first_seen)::INT AS day_offset, cohort_size,
    count(DISTINCT user_key) AS active_users, active_users / cohort_size AS retention
FROM clean_chat JOIN members USING (user_key)
WHERE dt IS NOT NULL
GROUP BY first_seen, dt, cohort_size
