-- uses: profile_columns
SELECT column_name, row_count - filled_count AS null_count,
    (20000 * null_count + row_count) // (2 * row_count) / 100 AS null_pct
FROM profile_columns
WHERE filled_count < row_count
