SELECT stream_name, floor(epoch(arrived_at) / 60)::BIGINT * 60 AS minute_s, count(*) AS records,
    count(*) FILTER (kind = 'rejected') AS rejected,
    count(*) FILTER (epoch_us(arrived_at) / 1e6 - ts > 30) AS late,
    max(epoch_us(arrived_at) / 1e6 - ts) AS max_lag_s
FROM decode_records JOIN stream_records USING (seq)
GROUP BY ALL
