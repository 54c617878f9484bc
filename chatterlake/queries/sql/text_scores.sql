-- The lexicon score of each distinct text, in decimal arithmetic.
WITH texts AS (
    SELECT DISTINCT text, list_filter(regexp_split_to_array(text, '[\s\v\x85\p{Z}]+'), lambda t: t <> '') AS pieces
    FROM message_bodies
), pieces AS (
    SELECT text, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM texts
), tokens AS (
    SELECT text, place, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS bare,
        CASE WHEN length(bare) < 3 THEN piece ELSE bare END AS word,
        regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}') AS capitals
    FROM pieces
), looked_up AS (
    SELECT text, place, capitals, lower(word) = 'but' AS is_but,
        CASE WHEN kind = 'valence' THEN weight::DECIMAL(6, 3) END AS valence,
        CASE WHEN kind = 'degree' THEN weight ELSE 0 END::DECIMAL(6, 3) AS degree,
        CASE WHEN kind = 'negation' THEN weight ELSE 1 END::DECIMAL(4, 3) AS negation
    FROM tokens LEFT JOIN word_lexicon ON token = lower(word)
), terms AS (
    SELECT text,
        (valence + sign(valence) * (
            CASE WHEN capitals AND NOT bool_and(capitals) OVER whole THEN 0.733 ELSE 0 END
            + lag(degree, 1, 0) OVER so_far + 0.95 * lag(degree, 2, 0) OVER so_far + 0.9 * lag(degree, 3, 0) OVER so_far
        ))::DECIMAL(20, 5)
        * lag(negation, 1, 1) OVER so_far * lag(negation, 2, 1) OVER so_far * lag(negation, 3, 1) OVER so_far
        * CASE sign(place - min(place) FILTER (is_but) OVER whole) WHEN -1 THEN 0.5 WHEN 1 THEN 1.5 ELSE 1.0 END AS term
    FROM looked_up
    WINDOW whole AS (PARTITION BY text), so_far AS (PARTITION BY text ORDER BY place)
), sums AS (
    SELECT text, coalesce(sum(term), 0) AS plain,
        0.292 * least(length(text) - length(replace(text, '!', '')), 4)
            + [0, 0, 0.36, 0.54, 0.96][1 + least(length(text) - length(replace(text, '?', '')), 4)] AS emphasis,
        (plain + sign(plain) * emphasis)::DOUBLE AS s
    FROM texts LEFT JOIN terms USING (text)
    GROUP BY text
)
SELECT text, round(s / sqrt(s * s + 15), 4) AS text_score FROM sums
