SELECT channel_name AS channel, raid_viewers AS incoming_viewers,
    row_number() OVER (ORDER BY raid_viewers DESC NULLS FIRST, channel_name) AS place,
    channel_name || ' #' || place AS label
FROM fact_event JOIN dim_channel USING (channel_key)
WHERE event_type = 'raid'
