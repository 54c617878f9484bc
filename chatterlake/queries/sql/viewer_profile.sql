SELECT channel, count(*) AS samples, min(viewer_count) AS min_viewers, max(viewer_count) AS max_viewers
FROM viewers_raw
GROUP BY channel
