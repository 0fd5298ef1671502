-- uses: parsed_lines
WITH sides AS (
    SELECT outlet_identifier, item_identifier, false AS is_new FROM raw_sales
    UNION ALL
    SELECT outlet_identifier, item_identifier, true FROM parsed_lines
    WHERE reject_reason IS NULL AND outlet_identifier IS NOT NULL
)
SELECT outlet_identifier, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new = covered) AS final_rows,
    count(DISTINCT item_identifier) FILTER (is_new = covered) AS final_items,
    CASE WHEN NOT covered THEN 'kept' WHEN old_rows = 0 THEN 'added' ELSE 'replaced' END AS outcome
FROM (SELECT *, bool_or(is_new) OVER (PARTITION BY outlet_identifier) AS covered FROM sides)
GROUP BY outlet_identifier, covered
