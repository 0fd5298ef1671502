-- uses: history_known
SELECT attribute, label, count(item_outlet_sales) AS value_count, avg(item_outlet_sales) AS avg_sales
FROM history_known UNPIVOT (label FOR attribute IN (outlet_type, outlet_size))
WHERE NOT regexp_full_match(label, ' *|NaN')
GROUP BY attribute, label
