SELECT * REPLACE (round(round(sent_sum * 1e6) / (1000 * msg_count)) / 1000 AS avg_sentiment) FROM delivered_items
