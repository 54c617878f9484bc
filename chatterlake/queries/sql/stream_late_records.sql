SELECT seq, channel, ts,
    max(ts) OVER (PARTITION BY channel ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
FROM decoded_records
WHERE kind = 'chat' AND ts IS NOT NULL
QUALIFY high_ts - ts > 30
