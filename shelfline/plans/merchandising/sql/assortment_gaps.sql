-- uses: wide_facts
WITH outlets AS (
    SELECT outlet_id, outlet_type, outlet_tier, count(*) OVER (PARTITION BY outlet_type, outlet_tier) AS group_outlets
    FROM (SELECT DISTINCT outlet_id, outlet_type, outlet_tier FROM wide_facts)
), items AS (
    SELECT outlet_type, outlet_tier, item_id, count(*) AS listing_outlets, avg(potential) AS expected_potential
    FROM wide_facts GROUP BY ALL
)
SELECT outlet_id, item_id, group_outlets, listing_outlets, expected_potential
FROM outlets JOIN items USING (outlet_type, outlet_tier)
ANTI JOIN wide_facts USING (outlet_id, item_id)
WHERE listing_outlets >= group_outlets / 2
