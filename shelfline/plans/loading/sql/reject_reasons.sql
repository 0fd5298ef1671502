-- uses: parsed_lines
SELECT file_name, reject_reason, count(*) AS line_count, min(line_no) AS first_line_no
FROM parsed_lines
WHERE reject_reason IS NOT NULL
GROUP BY file_name, reject_reason
