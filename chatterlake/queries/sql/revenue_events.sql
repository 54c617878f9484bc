SELECT channel_name AS channel, count(*) FILTER (event_type = 'sub') AS subs,
    count(*) FILTER (event_type = 'resub') AS resubs,
    count(*) FILTER (event_type IN ('subgift', 'submysterygift')) AS gifted
FROM fact_event JOIN dim_channel USING (channel_key)
GROUP BY ALL
