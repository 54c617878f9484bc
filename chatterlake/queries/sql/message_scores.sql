-- The scores of each distinct message body. Sums are in whole millionths, so halves are exact.
WITH listed AS (
    SELECT text, emotes, count(*) AS n, sum(round(weight * 1e6)) AS total
    FROM (SELECT text, emotes, unnest(emote_names) AS emote FROM message_bodies) JOIN emote_weights USING (emote)
    GROUP BY ALL
)
SELECT text, emotes, emote_names, text_score, round(total / n) / 1e6 AS emote_score,
    coalesce(round((round(text_score * 1e6) * n + total) / (2 * n)) / 1e6, text_score) AS sentiment_score
FROM message_bodies JOIN text_scores USING (text) LEFT JOIN listed USING (text, emotes)
