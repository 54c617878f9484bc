WITH pieces AS (
    SELECT text, unnest(regexp_split_to_array(text, '[\s\v\x85\p{Z}]+')) AS piece FROM clean_chat
), worded AS (
    SELECT DISTINCT text, true AS listed
    FROM (SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS bare FROM pieces)
        JOIN word_lexicon ON token = lower(CASE WHEN length(bare) < 3 THEN piece ELSE bare END)
    WHERE kind = 'valence'
), marked AS (
    SELECT room_id AS channel_key, listed IS NOT NULL AS word, emote_score IS NOT NULL AS emote
    FROM clean_chat c JOIN message_scores s ON s.text = c.text AND s.emotes = coalesce(c.emotes, '')
        LEFT JOIN worded w ON w.text = c.text
    WHERE msg_type IN ('chat', 'cheer') AND room_id > 0
)
SELECT channel_key, count(*) AS messages,
    count(*) FILTER (word AND NOT emote) AS words_only, count(*) FILTER (emote AND NOT word) AS emotes_only,
    count(*) FILTER (word AND emote) AS words_and_emotes, count(*) FILTER (NOT word AND NOT emote) AS uncovered,
    (messages - uncovered) / nullif(messages, 0) AS coverage
FROM marked
GROUP BY ROLLUP (channel_key)
