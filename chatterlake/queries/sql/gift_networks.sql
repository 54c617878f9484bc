WITH RECURSIVE gifts AS (
    SELECT user_key AS giver, left(sha256('chat-salt:' || (doc ->> 'recipientId')), 12) AS recipient
    FROM (SELECT *, try_cast(event_info AS JSON) AS doc FROM clean_chat WHERE msg_type = 'subgift')
    WHERE user_key IS NOT NULL AND json_type(doc, 'recipientId') = 'VARCHAR' AND (doc ->> 'recipientId') <> ''
), links(user_key, other, gave) AS (
    SELECT giver, recipient, true FROM gifts UNION ALL SELECT recipient, giver, false FROM gifts
), reach(user_key, smaller) AS (
    SELECT user_key, user_key FROM links
    UNION
    SELECT other, smaller FROM reach JOIN links USING (user_key) WHERE smaller < other
)
SELECT user_key, count(*) FILTER (gave) AS gifts_given, count(*) FILTER (NOT gave) AS gifts_received, network_key,
    count(*) OVER (PARTITION BY network_key) AS network_size
FROM links JOIN (SELECT user_key, min(smaller) AS network_key FROM reach GROUP BY user_key) USING (user_key)
GROUP BY user_key, network_key
