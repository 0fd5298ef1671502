-- uses: raw_known
WITH compared AS (
    SELECT item_type, item_weight,
        median(item_weight) OVER (PARTITION BY item_type) AS median_weight,
        IF(item_identifier IS NULL, NULL, median(item_weight) OVER (PARTITION BY item_identifier)) AS own_weight
    FROM raw_known
)
SELECT item_type, median_weight, count(*) AS filled_rows, count(own_weight) AS checked_rows,
    avg(abs(median_weight - own_weight)) AS mean_error_kg
FROM compared
WHERE item_weight IS NULL AND item_type IS NOT NULL AND median_weight IS NOT NULL
GROUP BY item_type, median_weight
