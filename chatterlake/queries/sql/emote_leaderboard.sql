WITH credited AS (
    SELECT tab, top_emote AS emote, sum(msg_count)::BIGINT AS weight, min(window_s) AS since
    FROM tab_rows
    WHERE top_emote <> ''
    GROUP BY ALL
)
SELECT tab, row_number() OVER (PARTITION BY tab ORDER BY weight DESC, since, emote)::INT AS place, emote, weight,
    coalesce(round(100 * weight / nullif(max(weight) OVER (PARTITION BY tab), 0)), 0)::INT AS pct
FROM credited
QUALIFY place <= 7
