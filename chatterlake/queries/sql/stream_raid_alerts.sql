SELECT seq, channel, ts,
    try_cast(nullif(regexp_extract(try_cast(event_info AS JSON) ->> 'viewerCount', '^[0-9]+$'), '') AS INT)
        AS incoming_viewers,
    (
        SELECT max_by(h.viewer_count, h.seq) FROM decoded_records h
        WHERE h.kind = 'heartbeat' AND h.channel = r.channel AND h.seq < r.seq
    ) AS current_viewers
FROM decoded_records r
WHERE kind = 'chat' AND msg_type = 'raid'
QUALIFY seq = min(seq) OVER (PARTITION BY channel, ts, user_id)
