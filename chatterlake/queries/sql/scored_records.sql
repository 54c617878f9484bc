-- The chat records of the stream with their emote names and scores.
SELECT r.*, s.* EXCLUDE (text, emotes)
FROM decoded_records r JOIN message_scores s ON s.text = coalesce(r.text, '') AND s.emotes = coalesce(r.emotes, '')
WHERE kind = 'chat'
