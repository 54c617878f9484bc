SELECT ts, channel AS channel_name, dt AS date_key, game AS game_name, viewer_count FROM silver_viewers
