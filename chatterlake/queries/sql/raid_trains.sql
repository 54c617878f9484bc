WITH RECURSIVE raids AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM raid_links WHERE ts IS NOT NULL)
), linked AS (
    SELECT r.*, first(p.id ORDER BY p.ts DESC, p.source_channel) AS parent
    FROM raids r LEFT JOIN raids p ON p.channel = r.source_channel AND p.ts < r.ts AND r.ts - p.ts <= 86400
    GROUP BY ALL
), trains AS (
    SELECT *, 0::BIGINT AS hops, source_channel AS origin_channel, ts AS origin_ts FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT l.*, hops + 1, origin_channel, origin_ts FROM linked l JOIN trains t ON l.parent = t.id
)
SELECT * EXCLUDE (id, parent) FROM trains
