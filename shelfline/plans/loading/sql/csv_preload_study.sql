-- uses: line_fields
WITH headers AS (
    SELECT file_name, texts AS titles FROM line_fields WHERE line_no = 1 AND balanced
), judged AS (
    SELECT file_name, texts, balanced AND len(texts) = len(titles) AS kept
    FROM line_fields JOIN headers USING (file_name)
    WHERE line_no > 1
), cells AS (
    SELECT file_name, unnest(range(1, len(texts) + 1)) AS place, unnest(texts) AS cell FROM judged WHERE kept
), typed AS (
    SELECT *, IF(cell IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL', 'None'), NULL, cell) AS known,
        IF(
            regexp_full_match(cell, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *') AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL
        ) AS amount
    FROM cells
), titled AS (
    SELECT file_name, unnest(range(1, len(titles) + 1)) AS place, unnest(titles) AS title FROM headers
), skips AS (
    SELECT file_name, count(*) AS skipped FROM judged WHERE NOT kept GROUP BY file_name
)
SELECT file_name, place::INTEGER AS position,
    translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
    count(cell) AS row_count, coalesce(max(skipped), 0) AS skipped_lines, count(cell) - count(known) AS null_count,
    count(amount) AS number_count, count(DISTINCT known) AS distinct_count,
    CASE WHEN count(known) = 0 THEN 'empty' WHEN count(known) = count(amount) THEN 'number' ELSE 'text' END AS kind,
    min(amount) AS min_value, median(amount) AS median_value, max(amount) AS max_value
FROM titled LEFT JOIN typed USING (file_name, place) LEFT JOIN skips USING (file_name)
GROUP BY file_name, place, title
