SELECT DISTINCT text, text_score FROM scored_chat WHERE text IS NOT NULL
