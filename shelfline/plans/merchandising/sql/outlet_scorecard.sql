-- uses: wide_facts
SELECT *,
    rank() OVER (PARTITION BY outlet_type ORDER BY total_potential DESC) AS type_rank,
    median(total_potential::DOUBLE) OVER (PARTITION BY outlet_type) AS type_median
FROM (
    SELECT outlet_id, outlet_type, count(*) AS catalog_breadth,
        100 * count(*) FILTER (price_tier = 'Premium') / count(*) AS premium_pct,
        sum(coalesce(potential, 0)) AS total_potential
    FROM wide_facts
    GROUP BY outlet_id, outlet_type
)
