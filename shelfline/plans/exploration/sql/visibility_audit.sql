-- uses: raw_known
SELECT
    count(*) AS row_count,
    count(*) - count(item_visibility) AS missing_rows,
    count(*) FILTER (item_visibility < 0) AS negative_rows,
    count(*) FILTER (item_visibility = 0) AS zero_rows,
    count(*) FILTER (item_visibility > 0 AND item_visibility <= 1) AS valid_rows,
    count(*) FILTER (item_visibility > 1) AS above_one_rows,
    100 * zero_rows / nullif(row_count, 0) AS zero_pct
FROM raw_known
