WITH raids AS (
    SELECT DISTINCT room_id AS room, ts AS raid_ts FROM clean_chat WHERE msg_type = 'raid' AND room_id > 0 AND ts IS NOT NULL
), stays AS (
    SELECT channel_key, min(ts) AS ts, max(ts) AS last_ts
    FROM room_messages
    WHERE user_key IS NOT NULL
    GROUP BY channel_key, user_key
), nearby AS (
    SELECT channel_key, ts, true AS is_message FROM room_messages
    UNION ALL BY NAME SELECT * FROM stays
    UNION ALL BY NAME SELECT channel_key, ts, viewer_count FROM viewers_raw JOIN dim_channel ON channel_name = channel
)
SELECT room AS channel_key, raid_ts,
    count(is_message) FILTER (ts < raid_ts) AS messages_before,
    count(is_message) FILTER (ts >= raid_ts) AS messages_after,
    count(last_ts) FILTER (ts >= raid_ts) AS newcomers,
    count(*) FILTER (ts >= raid_ts AND last_ts >= raid_ts + 86400) AS returned,
    max(viewer_count) FILTER (ts < raid_ts) AS viewers_before,
    max(viewer_count) FILTER (ts >= raid_ts) AS viewers_after
FROM raids LEFT JOIN nearby ON channel_key = room AND ts >= raid_ts - 300 AND ts < raid_ts + 300
GROUP BY room, raid_ts
