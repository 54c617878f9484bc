SELECT file_path, feed, count(*) AS line_count,
    sum((status = 'blank')::INT)::BIGINT AS blank_lines,
    sum((status = 'malformed')::INT)::BIGINT AS malformed_lines,
    sum((status = 'mistyped')::INT)::BIGINT AS mistyped_lines,
    sum((status = 'good')::INT)::BIGINT AS good_lines
FROM parsed_lines
GROUP BY file_path, feed
