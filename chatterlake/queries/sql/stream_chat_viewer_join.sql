SELECT h.seq, h.channel, h.ts, h.viewer_count, count(c.seq) AS messages,
    100 * count(c.seq) / nullif(h.viewer_count, 0) AS messages_per_100
FROM decoded_records h
LEFT JOIN decoded_records c ON c.kind = 'chat' AND c.channel = h.channel AND c.ts > h.ts - 60 AND c.ts <= h.ts
WHERE h.kind = 'heartbeat' AND h.ts IS NOT NULL
GROUP BY h.seq, h.channel, h.ts, h.viewer_count
