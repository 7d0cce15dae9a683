-- Every line with the header of its file, both split into fields.
SELECT
    *, string_split(line_text, chr(9)) AS fields, string_split(header, chr(9)) AS names
FROM file_lines
JOIN (
    SELECT file_name, min(line_id) AS header_id, arg_min(line_text, line_id) AS header
    FROM file_lines GROUP BY file_name
) USING (file_name)
