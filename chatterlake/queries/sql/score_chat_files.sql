SELECT file_path, ts, channel, room_id, msg_type, user_id, display_name, l.text, l.emotes, is_sub, is_mod, bits,
    event_info, sentiment_score
FROM parsed_lines l JOIN message_scores s ON s.text = coalesce(l.text, '') AND s.emotes = coalesce(l.emotes, '')
WHERE feed = 'chat' AND status = 'good'
