WITH broadcasts AS (
    SELECT channel, started_at, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples,
        max(viewers) AS peak_viewers, avg(viewers) AS avg_viewers
    FROM broadcast_samples
    GROUP BY ALL
)
SELECT b.*, count(c.ts) AS messages, count(DISTINCT user_key) AS chatters, coalesce(sum(bits), 0)::BIGINT AS cheer_bits
FROM broadcasts b
LEFT JOIN clean_chat c
    ON c.channel = b.channel AND msg_type IN ('chat', 'cheer') AND c.ts >= first_ts AND c.ts < last_ts + 60
GROUP BY ALL
