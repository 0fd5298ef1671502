-- uses: history_numbers
WITH numbers AS MATERIALIZED (FROM history_numbers)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
    CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
        THEN corr(a.x, b.x) END AS correlation
FROM numbers a JOIN numbers b USING (row_no)
GROUP BY a.column_name, b.column_name
