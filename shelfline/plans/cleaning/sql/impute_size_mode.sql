-- uses: history_known, format_fills
SELECT
    h.outlet_type,
    count(outlet_size) AS known_rows,
    coalesce(commonest_size, 'N/A') AS fill_size,
    count(*) FILTER (outlet_size = coalesce(commonest_size, 'N/A')) AS mode_rows,
    count(*) - count(outlet_size) AS filled_rows
FROM history_known h
LEFT JOIN format_fills f ON f.source_table = 'sales_history' AND f.outlet_type = h.outlet_type
GROUP BY h.outlet_type, commonest_size
