SELECT
    file_name,
    len(names)::INTEGER AS header_fields,
    count(*) FILTER (line_text NOT IN ('', header) AND len(fields) = len(names)) AS data_lines,
    count(*) FILTER (line_id > header_id AND line_text = nullif(header, '')) AS header_repeats,
    count(*) FILTER (line_id > header_id AND line_text = '') AS empty_lines,
    count(*) FILTER (line_text <> '' AND len(fields) < len(names)) AS short_lines,
    count(*) FILTER (len(fields) > len(names)) AS long_lines
FROM headed_lines
GROUP BY file_name, names
