WITH gaps AS (
    SELECT channel, started_at, ts AS gap_from, lead(ts) OVER (PARTITION BY channel, started_at ORDER BY ts) AS gap_to
    FROM broadcast_samples
    QUALIFY gap_to - gap_from > 120
)
SELECT *, (SELECT count(*) FROM clean_chat c WHERE c.channel = gaps.channel AND ts > gap_from AND ts < gap_to) AS chat_rows
FROM gaps
