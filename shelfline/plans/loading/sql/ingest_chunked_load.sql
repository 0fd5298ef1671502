-- uses: parsed_lines
WITH chunked AS (
    SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1) // 2000 AS chunk FROM parsed_lines
), decided AS (
    SELECT *, count(reject_reason) OVER (PARTITION BY file_name ORDER BY chunk) = 0 AS loaded FROM chunked
)
SELECT file_name, count(line_no) AS source_rows, count(reject_reason) AS rejected_rows,
    count(*) FILTER (loaded) AS inserted_rows, min(line_no) FILTER (NOT loaded) AS resume_line_no,
    IF(inserted_rows = source_rows, 'complete', 'partial') AS status
FROM (SELECT DISTINCT file_name FROM catalog_lines) LEFT JOIN decided USING (file_name)
GROUP BY file_name
