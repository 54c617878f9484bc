WITH observed AS (
    SELECT room_id AS channel_key, user_key, ts, bool_or(is_sub) AS is_sub
    FROM clean_chat
    WHERE room_id > 0 AND user_key IS NOT NULL AND ts IS NOT NULL AND is_sub IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM observed
    QUALIFY is_sub IS DISTINCT FROM lag(is_sub) OVER (PARTITION BY channel_key, user_key ORDER BY ts)
)
SELECT channel_key, user_key, row_number() OVER life AS version_no, is_sub, ts AS valid_from,
    lead(ts) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY channel_key, user_key ORDER BY ts)
