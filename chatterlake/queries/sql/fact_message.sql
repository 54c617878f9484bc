SELECT ts, room_id AS channel_key, user_key, dt AS date_key, bits, is_sub, is_mod, length(text)::INT AS msg_len,
    emotes <> '' AS has_emote, sentiment_score
FROM silver_chat
WHERE msg_type IN ('chat', 'cheer')
