SELECT channel_key, row_number() OVER (PARTITION BY channel_key ORDER BY sum(bits) DESC, user_key)::INT AS place,
    user_key, sum(bits)::BIGINT AS cheer_bits, count(*) AS cheers,
    sum(bits) / sum(sum(bits)) OVER (PARTITION BY channel_key) AS bits_share
FROM room_messages
WHERE user_key IS NOT NULL AND bits > 0
GROUP BY channel_key, user_key
QUALIFY place <= 10
