-- uses: history_known
SELECT count(item_outlet_sales) AS value_count, avg(item_outlet_sales) AS sales_mean,
    median(item_outlet_sales) AS sales_median,
    CASE WHEN value_count < 3 THEN NULL WHEN count(DISTINCT item_outlet_sales) = 1 THEN 0
        ELSE skewness(item_outlet_sales) END AS sales_skewness
FROM history_known
