WITH used AS (
    SELECT dt, emote, count(*) AS uses
    FROM (SELECT dt, unnest(emote_names) AS emote FROM room_messages JOIN message_bodies USING (text, emotes))
    WHERE emote <> '' AND dt IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT coalesce(sum(uses), 0) FROM used o WHERE o.emote = u.emote AND u.dt - o.dt BETWEEN 1 AND 7)
            / (SELECT sum(uses) FROM used o WHERE u.dt - o.dt BETWEEN 1 AND 7)
            * (SELECT sum(uses) FROM used o WHERE o.dt = u.dt) AS expected_uses
    FROM used u
)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY surprise DESC, emote)::INT AS place, emote, uses,
    expected_uses, surprise
FROM (SELECT *, (uses - expected_uses) / sqrt(expected_uses + 1) AS surprise FROM compared)
WHERE surprise > 0
QUALIFY place <= 5
