-- uses: wide_facts, history_known
WITH ranked AS (
    SELECT f.outlet_type, potential, item_outlet_sales AS sales,
        rank() OVER (PARTITION BY f.outlet_type ORDER BY potential)
            + (count(*) OVER (PARTITION BY f.outlet_type, potential) - 1) / 2 AS potential_rank,
        rank() OVER (PARTITION BY f.outlet_type ORDER BY item_outlet_sales)
            + (count(*) OVER (PARTITION BY f.outlet_type, item_outlet_sales) - 1) / 2 AS sales_rank
    FROM wide_facts f JOIN history_known ON item_identifier = item_id AND outlet_identifier = outlet_id
    WHERE potential IS NOT NULL AND item_outlet_sales IS NOT NULL
)
SELECT outlet_type, count(*) AS observations,
    IF(count(DISTINCT potential) > 1 AND count(DISTINCT sales) > 1, corr(potential, sales), NULL) AS pearson,
    IF(count(DISTINCT potential) > 1 AND count(DISTINCT sales) > 1, corr(potential_rank, sales_rank), NULL) AS spearman
FROM ranked
GROUP BY outlet_type
