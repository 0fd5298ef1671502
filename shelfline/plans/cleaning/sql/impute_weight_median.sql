-- uses: history_known
SELECT
    item_type,
    count(item_weight) AS known_rows,
    CASE WHEN item_type IS NOT NULL THEN median(item_weight) END AS median_weight,
    CASE WHEN median_weight IS NULL THEN 0 ELSE count(*) - known_rows END AS filled_rows,
    count(*) - known_rows - filled_rows AS unfilled_rows
FROM history_known
GROUP BY item_type
