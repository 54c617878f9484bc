SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER copies = 1 THEN 'inserted' ELSE 'replaced' END AS outcome
FROM (SELECT *, false AS is_new FROM silver_chat UNION ALL SELECT *, true FROM silver_increment)
WINDOW copies AS (PARTITION BY ts, user_key, text, msg_type)
QUALIFY row_number() OVER (copies ORDER BY channel, room_id, emotes, is_sub, is_mod, bits, is_new) = 1
