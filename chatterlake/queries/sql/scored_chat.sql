-- Raw chat with its emote names and scores.
SELECT c.*, s.* EXCLUDE (text, emotes)
FROM chat_raw c JOIN message_scores s ON s.text = coalesce(c.text, '') AND s.emotes = coalesce(c.emotes, '')
