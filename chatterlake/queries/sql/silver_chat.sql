SELECT c.* EXCLUDE (dt), sentiment_score, dt
FROM clean_chat c JOIN message_scores s ON s.text = coalesce(c.text, '') AND s.emotes = coalesce(c.emotes, '')
