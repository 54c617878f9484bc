WITH observed AS (
    SELECT room_id AS channel_key, ts, min(channel) AS channel_name
    FROM clean_chat
    WHERE room_id > 0 AND ts IS NOT NULL AND channel <> ''
    GROUP BY ALL
), changes AS (
    SELECT * FROM observed
    QUALIFY channel_name IS DISTINCT FROM lag(channel_name) OVER (PARTITION BY channel_key ORDER BY ts)
)
SELECT channel_key, row_number() OVER life AS version_no, channel_name, ts AS valid_from,
    lead(ts) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY channel_key ORDER BY ts)
