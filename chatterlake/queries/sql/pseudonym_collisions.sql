WITH digests AS (
    SELECT sha256('chat-salt:' || user_id) AS digest, unnest([4, 6, 8, 10, 12, 16]) AS key_length
    FROM (SELECT user_id FROM chat_raw UNION SELECT NULL)
), keyed AS (
    SELECT key_length, left(digest, key_length) AS key,
        count(digest) OVER (PARTITION BY key_length, left(digest, key_length)) AS holders
    FROM digests
)
SELECT key_length, count(key) AS user_ids, count(DISTINCT key) AS distinct_keys,
    count(*) FILTER (holders > 1) AS colliding_ids
FROM keyed
GROUP BY key_length
