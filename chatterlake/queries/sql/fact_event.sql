SELECT ts, room_id AS channel_key, user_key, dt AS date_key, msg_type AS event_type,
    try_cast(nullif(regexp_extract(try_cast(event_info AS JSON) ->> 'viewerCount', '^[0-9]+$'), '') AS INT)
        AS raid_viewers
FROM clean_chat
WHERE msg_type NOT IN ('chat', 'cheer')
