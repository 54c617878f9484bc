WITH latest AS (
    SELECT coalesce(nullif(channel_name, ''), channel[10:]) AS name, coalesce(viewers, 0) AS viewers,
        coalesce(game, '') AS game, window_s
    FROM metrics_store
    WHERE starts_with(channel, '#viewers#') AND window_s >= (SELECT max(window_s) FROM metrics_store) - 300
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY window_s DESC, channel DESC) = 1
)
SELECT name AS channel, viewers, game, window_s, row_number() OVER (ORDER BY viewers DESC, name) AS place,
    coalesce(round(100 * viewers::BIGINT / nullif(max(viewers) OVER (), 0)), 0)::INT AS pct
FROM latest
