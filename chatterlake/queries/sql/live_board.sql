WITH tiles AS (
    SELECT t.tab, coalesce(sum(msg_count), 0)::BIGINT AS messages,
        coalesce(sum(round(avg_sentiment * 1e6) * msg_count) / nullif(1e6 * messages, 0), 0) AS sentiment,
        first(top_emote ORDER BY window_s DESC, channel DESC) FILTER (top_emote <> '') AS newest
    FROM (SELECT tab FROM tab_rows UNION SELECT NULL) t
    LEFT JOIN (SELECT * FROM tab_rows WHERE window_s >= (SELECT max(window_s) FROM metrics_store) - 15) r
        ON r.tab IS NOT DISTINCT FROM t.tab
    GROUP BY t.tab
)
SELECT tab, messages, messages / 15 AS rate, sentiment,
    CASE WHEN sentiment > 0.05 THEN 'pos' WHEN sentiment < -0.05 THEN 'neg' ELSE 'neu' END AS label,
    least(greatest(50 + 50 * sentiment, 0), 100) AS gauge,
    coalesce(newest, (SELECT emote FROM emote_leaderboard l WHERE place = 1 AND l.tab IS NOT DISTINCT FROM tiles.tab))
        AS emote,
    (SELECT coalesce(sum(viewers), 0)::BIGINT FROM viewer_ranking WHERE channel = coalesce(tab, channel)) AS viewers,
    (SELECT game FROM viewer_ranking WHERE channel = tab) AS game,
    NOT EXISTS (FROM recent_metrics WHERE window_s >= (SELECT max(window_s) FROM metrics_store) - 30) AS is_stale
FROM tiles
