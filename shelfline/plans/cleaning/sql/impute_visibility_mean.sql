-- uses: history_known, category_fills
SELECT
    h.item_type,
    count(*) FILTER (item_visibility > 0) AS positive_rows,
    mean_visibility AS fill_value,
    count(*) FILTER (item_visibility = 0) AS zero_rows,
    avg(item_visibility) AS mean_before,
    avg(CASE WHEN item_visibility = 0 THEN mean_visibility ELSE item_visibility END) AS mean_after
FROM history_known h
LEFT JOIN category_fills f ON f.source_table = 'sales_history' AND f.item_type = h.item_type
GROUP BY h.item_type, mean_visibility
