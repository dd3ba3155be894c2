-- Per row-delivered file with lines: distinct lines, lines with a copy landed more than
-- seven days after the file, and the largest lateness in fractional days.
SELECT h.extract_id,
    CAST(count(DISTINCT h.line_id) AS BIGINT) AS lines,
    CAST(count(DISTINCT h.line_id) FILTER (WHERE h.loaded_at > f.uploaded_at + INTERVAL 7 DAY) AS BIGINT) AS late_lines,
    max(epoch_us(h.loaded_at) - epoch_us(f.uploaded_at)) / 86400000000.0 AS max_lateness_days
FROM holding_rows h
JOIN extract_files f ON f.extract_id = h.extract_id AND f.delivery = 'rows'
GROUP BY h.extract_id
