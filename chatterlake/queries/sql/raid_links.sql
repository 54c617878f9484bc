-- The raids between two named channels.
SELECT doc ->> 'login' AS source_channel, channel, ts
FROM (SELECT *, try_cast(event_info AS JSON) AS doc FROM clean_chat WHERE msg_type = 'raid')
WHERE json_type(doc, 'login') = 'VARCHAR' AND source_channel NOT IN ('', channel) AND channel <> ''
