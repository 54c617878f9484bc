WITH objects(section, place, doc) AS (
    SELECT 'kpis', 1::BIGINT, to_json(t) FROM kpi_totals t(msgs, users, channels, days, raids, bits)
    UNION ALL SELECT 'by_channel', row_number() OVER (ORDER BY msgs DESC, channel), to_json(t)
    FROM channel_summary t(channel, msgs, dau, sub_pct, avg_sent)
    UNION ALL SELECT 'daily', row_number() OVER (ORDER BY dt, channel), to_json(t)
    FROM daily_trend t(dt, channel, msgs, avg_sent)
    UNION ALL SELECT 'revenue', row_number() OVER (ORDER BY subs DESC, resubs DESC, channel), to_json(t)
    FROM revenue_events t(channel, subs, resubs, gifts)
    UNION ALL SELECT 'raids', place, to_json({channel: channel, viewers: incoming_viewers}) FROM raid_attribution
    UNION ALL SELECT 'viewers', row_number() OVER (ORDER BY peak DESC, channel), to_json(t)
    FROM peak_viewers t(channel, peak, game)
)
SELECT section, place, field,
    CASE WHEN json_type(doc, field) <> 'VARCHAR' THEN (doc ->> field)::DOUBLE END AS num,
    CASE WHEN json_type(doc, field) = 'VARCHAR' THEN doc ->> field END AS txt
FROM (SELECT *, unnest(json_keys(doc)) AS field FROM objects)
