SELECT file_path, ts, channel, viewer_count, game, title, started_at
FROM parsed_lines
WHERE feed = 'viewers' AND status = 'good'
