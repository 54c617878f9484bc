SELECT ts, channel, text, emotes, text_score, emote_score, sentiment_score,
    CASE WHEN sentiment_score > 0.05 THEN 'pos' WHEN sentiment_score < -0.05 THEN 'neg' ELSE 'neu' END AS label
FROM scored_chat
