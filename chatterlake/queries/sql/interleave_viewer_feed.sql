WITH turns AS (
    SELECT *,
        row_number() OVER (PARTITION BY channel ORDER BY coalesce(ts, 0), viewer_count, game, title, started_at) AS turn
    FROM viewers_raw
    WHERE channel IN (SELECT channel FROM chat_raw)
)
SELECT row_number() OVER (ORDER BY turn, channel) - 1 AS row_no, (1781200000 + 12 * row_no)::DOUBLE AS ts,
    channel, viewer_count, game, title, started_at
FROM turns
