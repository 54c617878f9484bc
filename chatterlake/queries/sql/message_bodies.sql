-- Each distinct text and span string of any source, with the emote names that the spans point at.
WITH written AS (
    SELECT text, emotes FROM chat_raw
    UNION ALL SELECT text, emotes FROM parsed_lines
    UNION ALL SELECT text, emotes FROM decoded_records
), bodies AS (
    SELECT DISTINCT coalesce(text, '') AS text, coalesce(emotes, '') AS emotes FROM written
), spanned AS (
    SELECT *, [
        string_split(span, '-')::BIGINT[]
        FOR span IN flatten([
            string_split(chunk[strpos(chunk, ':') + 1:], ',')
            FOR chunk IN string_split(emotes, '/') IF contains(chunk, ':')
        ]) IF regexp_full_match(span, '[0-9]{1,9}-[0-9]{1,9}')
    ] AS spans
    FROM bodies
)
SELECT text, emotes,
    [substring(text, span[1] + 1, greatest(span[2] - span[1] + 1, 0)) FOR span IN spans] AS emote_names
FROM spanned
