WITH named AS (
    SELECT channel_key, user_key, emote_names, row_number() OVER () AS id
    FROM room_messages JOIN message_bodies USING (text, emotes)
), counted AS (
    SELECT channel_key, emote, count(*) AS uses, count(DISTINCT id) AS messages, count(DISTINCT user_key) AS chatters
    FROM (SELECT *, unnest(emote_names) AS emote FROM named)
    WHERE emote <> ''
    GROUP BY ALL
)
SELECT channel_key, row_number() OVER (PARTITION BY channel_key ORDER BY uses DESC, emote)::INT AS place, emote, uses,
    messages, chatters, uses / sum(uses) OVER (PARTITION BY channel_key) AS use_share
FROM counted
QUALIFY place <= 7
