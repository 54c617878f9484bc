WITH RECURSIVE closest AS (
    SELECT channel_key,
        first(channel_a + channel_b - channel_key ORDER BY jaccard DESC, channel_a + channel_b) AS closest_key
    FROM (SELECT DISTINCT channel_key FROM room_messages WHERE user_key IS NOT NULL)
    LEFT JOIN audience_overlap ON channel_key IN (channel_a, channel_b)
    GROUP BY channel_key
), links(a, b) AS (
    SELECT channel_key, closest_key FROM closest UNION SELECT closest_key, channel_key FROM closest
), reach(channel_key, other) AS (
    SELECT channel_key, channel_key FROM closest
    UNION
    SELECT channel_key, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT channel_key, closest_key, min(other) AS community_key, count(*) AS community_size
FROM closest JOIN reach USING (channel_key)
GROUP BY ALL
