WITH listed AS (
    SELECT outlet_establishment_year AS opening_year, outlet_identifier, item_identifier,
        count(DISTINCT item_identifier) OVER (PARTITION BY outlet_establishment_year, outlet_identifier) AS breadth
    FROM raw_sales
    WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL AND outlet_establishment_year IS NOT NULL
)
SELECT opening_year, count(DISTINCT outlet_identifier) AS outlet_count, count(DISTINCT item_identifier) AS skus,
    first(outlet_identifier ORDER BY breadth DESC, outlet_identifier) AS widest_outlet, max(breadth) AS widest_skus
FROM listed
GROUP BY opening_year
