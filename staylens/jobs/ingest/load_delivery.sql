SELECT
    table_name,
    count(*) FILTER (line_text NOT IN ('', header) AND len(fields) = len(names)) AS rows_loaded,
    count(*) FILTER (line_text <> '' AND len(fields) <> len(names)) AS lines_set_aside
FROM (
    VALUES ('listings', 'listings_'), ('reviews', 'reviews_'), ('calendar', 'calendar_'),
        ('neighborhood_test', 'labels_')
) AS kinds (table_name, prefix)
LEFT JOIN headed_lines ON starts_with(file_name, prefix)
GROUP BY table_name
