-- Silver chat before scoring.
SELECT ts, channel, room_id, msg_type, left(sha256('chat-salt:' || user_id), 12) AS user_key, text, emotes,
    is_sub, is_mod, bits, event_info, DATE '1970-01-01' + floor(ts / 86400)::INT AS dt
FROM chat_raw
WHERE text IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts, user_id, text, msg_type ORDER BY channel, room_id, emotes, is_sub, is_mod, bits, event_info
) = 1
