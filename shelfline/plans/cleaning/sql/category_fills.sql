-- uses: both_known
-- The mean is taken from an exact decimal sum, so that it does not depend on the order of the rows.
SELECT
    source_table,
    item_type,
    median(item_weight) AS median_weight,
    (sum(item_visibility::VARCHAR::DECIMAL(38, 18)) FILTER (item_visibility > 0)::VARCHAR::DOUBLE
        / count(*) FILTER (item_visibility > 0))::DECIMAL(38, 15)::VARCHAR::DOUBLE AS mean_visibility
FROM both_known
WHERE item_type IS NOT NULL
GROUP BY source_table, item_type
