WITH occurrences AS (
    SELECT batch_id, channel, seq, generate_subscripts(emote_names, 1) AS span_no, unnest(emote_names) AS emote
    FROM scored_records
), leaders AS (
    SELECT batch_id, channel, emote
    FROM occurrences
    GROUP BY batch_id, channel, emote
    QUALIFY row_number() OVER (PARTITION BY batch_id, channel ORDER BY count(*) DESC, min([seq, span_no])) = 1
)
SELECT batch_id, channel, count(*) AS msg_count, sum(round(sentiment_score * 1e6)) / 1e6 AS sent_sum,
    round(sum(round(sentiment_score * 1e6)) / (1000 * count(*))) / 1000 AS avg_sentiment,
    coalesce(any_value(emote), '') AS top_emote
FROM scored_records LEFT JOIN leaders USING (batch_id, channel)
GROUP BY batch_id, channel
