-- uses: history_known
WITH points AS (
    SELECT 'plain' AS series, item_outlet_sales AS x FROM history_known WHERE item_outlet_sales IS NOT NULL
    UNION ALL SELECT 'log', ln(1 + item_outlet_sales) FROM history_known WHERE item_outlet_sales > -1
), spans AS (
    SELECT series, min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM points GROUP BY series
), counts AS (
    SELECT series, least(floor(40 * (x - lo) / (hi - lo)), 39)::INTEGER AS bin_no, count(*) AS n
    FROM points JOIN spans USING (series) GROUP BY ALL
)
SELECT series, bin_no, lo + bin_no * (hi - lo) / 40 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 40 AS bin_high,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(40))::INTEGER AS bin_no FROM spans) LEFT JOIN counts USING (series, bin_no)
