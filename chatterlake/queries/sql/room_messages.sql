-- The messages and cheers of valid rooms, before scoring.
SELECT *, room_id AS channel_key, dt AS date_key FROM clean_chat WHERE msg_type IN ('chat', 'cheer') AND room_id > 0
