SELECT DISTINCT room_id AS channel_key, channel AS channel_name FROM clean_chat WHERE room_id > 0
