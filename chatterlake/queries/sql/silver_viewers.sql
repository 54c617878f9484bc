SELECT *, DATE '1970-01-01' + floor(ts / 86400)::INT AS dt FROM viewers_raw WHERE viewer_count IS NOT NULL
