WITH timed AS (
    SELECT *, floor(ts)::BIGINT AS window_s FROM scored_records WHERE ts IS NOT NULL
), leaders AS (
    SELECT channel, window_s, emote
    FROM (SELECT channel, window_s, unnest(emote_names) AS emote FROM timed)
    WHERE emote <> ''
    GROUP BY channel, window_s, emote
    QUALIFY row_number() OVER (PARTITION BY channel, window_s ORDER BY count(*) DESC, emote) = 1
)
SELECT channel, window_s, count(*) AS msg_count, sum(round(sentiment_score * 1e6)) / 1e6 AS sent_sum,
    round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment,
    coalesce(any_value(emote), '') AS top_emote
FROM timed LEFT JOIN leaders USING (channel, window_s)
GROUP BY channel, window_s
