SELECT ts, channel, generate_subscripts(emote_names, 1)::INT AS span_no, unnest(emote_names) AS emote
FROM scored_chat
