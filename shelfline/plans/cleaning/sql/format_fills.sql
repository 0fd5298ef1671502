-- uses: both_known
SELECT source_table, outlet_type, outlet_size AS commonest_size
FROM both_known
WHERE outlet_type IS NOT NULL AND outlet_size IS NOT NULL
GROUP BY source_table, outlet_type, outlet_size
QUALIFY row_number() OVER (PARTITION BY source_table, outlet_type ORDER BY count(*) DESC, outlet_size) = 1
