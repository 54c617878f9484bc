SELECT user_key, bool_or(is_sub) AS ever_sub, min(dt) AS first_seen FROM clean_chat GROUP BY user_key
