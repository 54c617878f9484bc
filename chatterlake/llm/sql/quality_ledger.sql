-- Measurements, failure bits and verdicts of the quality rules, for documents with distinct ids.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), lines AS (
    SELECT doc_id, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words, count(*) AS uses
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    GROUP BY doc_id, line
), by_line AS (
    SELECT doc_id,
           sum(uses * sign(line_words)) AS n_lines,
           sum((uses - 1) * sign(line_words))::BIGINT AS n_dup_lines,
           sum((uses - 1) * line_words) AS n_dup_line_words,
           sum(uses * regexp_matches(line, '^\s*[-*•‣◦]\s')::INT) AS n_bullet_lines,
           sum(uses * regexp_matches(line, '(\.\.\.|…)\s*$')::INT) AS n_ellipsis_lines
    FROM lines GROUP BY doc_id
), repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), by_phrase AS (
    SELECT doc_id, count(DISTINCT covered) AS covered_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated) GROUP BY doc_id
), ledger AS (
    SELECT doc_id, n_dup_lines,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(covered_words, 0) AS n_repeat_words,
           len(list_filter(words, lambda word: regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]'))) AS n_letter_words,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           n_lines, n_dup_line_words, n_bullet_lines, n_ellipsis_lines
    FROM texts JOIN by_line USING (doc_id) LEFT JOIN by_phrase USING (doc_id)
), judged AS (
    SELECT *,
           (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::INT
           + 4 * (100 * n_symbols > 10 * n_words)::INT
           + 8 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
           + 16 * (100 * n_letter_words < 80 * n_words)::INT
           + 32 * (100 * n_capitals > 40 * word_chars)::INT
           + 64 * (100 * n_dup_lines > 30 * n_lines AND 100 * n_dup_line_words > 20 * n_words)::INT
           + 128 * (100 * n_bullet_lines > 90 * n_lines)::INT
           + 256 * (100 * n_ellipsis_lines > 30 * n_lines)::INT AS failure_bits
    FROM ledger
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 <> 0 AS base_failed, failure_bits = 0 AS kept, failure_bits, 3 AS policy_version
FROM judged
