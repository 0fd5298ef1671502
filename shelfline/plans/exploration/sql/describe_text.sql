-- uses: raw_without_gaps, profile_columns
WITH counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_without_gaps) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(cell) AS distinct_count,
    first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM profile_columns LEFT JOIN counts USING (column_name)
WHERE kind = 'text'
GROUP BY column_name
