WITH orphans AS (
    SELECT *, (SELECT list(channel_key) FROM dim_channel WHERE channel_name = nullif(channel, '')) AS candidates
    FROM clean_chat
    WHERE coalesce(room_id, 0) <= 0
)
SELECT ts, channel, room_id, user_key, msg_type, CASE WHEN len(candidates) = 1 THEN candidates[1] END AS channel_key,
    CASE WHEN len(candidates) = 1 THEN 'repaired' WHEN len(candidates) > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome
FROM orphans
