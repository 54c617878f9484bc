SELECT file_path, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_count
FROM parsed_lines
WHERE feed = 'chat'
GROUP BY file_path
