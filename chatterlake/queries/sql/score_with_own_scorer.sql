WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM scored_chat
), by_words AS (
    SELECT id, least(greatest(round(sum(round(weight * 1e6)) / (400 * count(*))) / 1e4, -1), 1) AS own
    FROM (SELECT id, lower(unnest(regexp_split_to_array(text, '[\s\v\x85\p{Z}]+'))) AS token FROM numbered)
    JOIN word_lexicon USING (token)
    WHERE kind = 'valence'
    GROUP BY id
), by_emotes AS (
    SELECT id, count(*) AS n, sum(round(weight * 1e6)) AS total
    FROM (SELECT id, unnest(emote_names) AS emote FROM numbered) JOIN emote_weights USING (emote)
    GROUP BY id
)
SELECT ts, channel, text, coalesce(own, 0) AS text_score,
    coalesce(round((round(coalesce(own, 0) * 1e6) * n + total) / (2 * n)) / 1e6, own, 0) AS sentiment_score
FROM numbered LEFT JOIN by_words USING (id) LEFT JOIN by_emotes USING (id)
