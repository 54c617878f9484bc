SELECT seq, ts, channel, room_id, msg_type, left(sha256('chat-salt:' || user_id), 12) AS user_key, text, emotes,
    is_sub, is_mod, bits, event_info, sentiment_score, DATE '1970-01-01' + floor(ts / 86400)::INT AS dt
FROM scored_records
WHERE text IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY ts, user_id, text, msg_type)
