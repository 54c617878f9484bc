SELECT DISTINCT dt AS date_key, dayofweek(dt)::INT AS dow, year(dt)::INT AS yr, month(dt)::INT AS mon FROM clean_chat
