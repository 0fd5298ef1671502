SELECT
    item_fat_content AS raw_label,
    count(*) AS row_count,
    CASE WHEN raw_label IN ('LF', 'low fat') THEN 'Low Fat' WHEN raw_label = 'reg' THEN 'Regular' ELSE raw_label END
        AS clean_label,
    clean_label IN ('Low Fat', 'Regular') AS is_valid
FROM sales_history
WHERE item_fat_content IS NOT NULL
GROUP BY item_fat_content
