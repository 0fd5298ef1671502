SELECT attribute, label, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS row_pct,
    count(DISTINCT outlet_identifier) AS outlet_count
FROM raw_sales UNPIVOT (label FOR attribute IN (outlet_type, outlet_location_type))
GROUP BY attribute, label
