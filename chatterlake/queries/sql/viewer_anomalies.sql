WITH minutes AS (
    SELECT channel, floor(ts / 60)::BIGINT * 60 AS minute_s, max(viewer_count) AS viewers
    FROM channel_samples
    GROUP BY ALL
), compared AS (
    SELECT m.*, median(o.viewers::DOUBLE) AS usual_viewers
    FROM minutes m JOIN minutes o ON o.channel = m.channel AND abs(o.minute_s - m.minute_s) <= 300
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, CASE WHEN viewers < usual_viewers THEN 'drop' ELSE 'spike' END AS anomaly
FROM compared
WHERE viewers < usual_viewers / 2 OR viewers > usual_viewers * 2
