SELECT DISTINCT game AS game_name FROM silver_viewers WHERE game <> ''
