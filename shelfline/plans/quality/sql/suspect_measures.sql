-- uses: raw_known
SELECT item_identifier, outlet_identifier, column_name, reported,
    median(reported) OVER (PARTITION BY column_name, item_identifier) AS item_median
FROM raw_known UNPIVOT (reported FOR column_name IN (item_weight, item_mrp))
WHERE item_identifier IS NOT NULL AND reported > 0
QUALIFY reported >= 5 * item_median OR 5 * reported <= item_median
