WITH classed AS (
    SELECT channel, arrived_s // 60 * 60 AS arrived, floor(ts / 60)::BIGINT * 60 AS written,
        CASE WHEN text IS NULL THEN 'null_text'
            WHEN seq > min(seq) OVER (PARTITION BY ts, user_id, text, msg_type) THEN 'duplicate'
            WHEN coalesce(msg_type, '') NOT IN ('chat', 'cheer') THEN 'non_message'
            WHEN ts IS NULL THEN 'undated'
            ELSE 'counted' END AS class
    FROM decoded_records
    WHERE kind = 'chat'
), sides AS (
    SELECT channel, arrived AS minute_s, class, arrived <> written AS moved FROM classed
    UNION ALL SELECT channel, written, 'batch', arrived <> written FROM classed WHERE class = 'counted'
)
SELECT channel, minute_s, count(*) FILTER (class <> 'batch') AS live_count,
    count(*) FILTER (class = 'null_text') AS null_text, count(*) FILTER (class = 'duplicate') AS duplicates,
    count(*) FILTER (class = 'non_message') AS non_messages, count(*) FILTER (class = 'undated') AS undated,
    count(*) FILTER (class = 'counted' AND moved) AS moved_out, count(*) FILTER (class = 'batch' AND moved) AS moved_in,
    count(*) FILTER (class = 'batch') AS batch_count
FROM sides
GROUP BY ALL
