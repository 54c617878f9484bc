SELECT batch_id, channel, seq, viewer_count AS viewers, coalesce(game, '') AS game
FROM decoded_records
WHERE kind = 'heartbeat'
QUALIFY row_number() OVER (PARTITION BY batch_id, channel ORDER BY coalesce(ts, 0) DESC, seq DESC) = 1
