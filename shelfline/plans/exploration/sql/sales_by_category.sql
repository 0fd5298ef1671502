-- uses: history_known
SELECT item_type, coalesce(sum(item_outlet_sales), 0) AS total_sales, avg(item_outlet_sales) AS avg_sales,
    count(item_outlet_sales) AS n_items
FROM history_known
WHERE item_type IS NOT NULL
GROUP BY item_type
