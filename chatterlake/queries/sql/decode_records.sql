SELECT seq, kind, ts, channel, room_id, msg_type, user_id, text, emotes, viewer_count, game
FROM decoded_records
WHERE kind <> 'rejected'
UNION ALL BY NAME
SELECT seq, kind FROM decoded_records WHERE kind = 'rejected'
