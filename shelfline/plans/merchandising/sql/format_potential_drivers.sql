-- uses: wide_facts
WITH facts AS (
    SELECT outlet_type, outlet_id, potential::DOUBLE AS own,
        avg(potential) OVER () AS chain_mean,
        avg(potential) OVER (PARTITION BY item_id) AS item_mean,
        (price::DOUBLE - avg(price) OVER (PARTITION BY item_id)) * shelf::DOUBLE AS price_term
    FROM wide_facts
    WHERE potential IS NOT NULL
), formats AS (
    SELECT outlet_type, count(DISTINCT outlet_id) AS outlets, count(*) AS listed, max(chain_mean) AS usual,
        sum(own) AS total, sum(item_mean - chain_mean) AS by_mix, sum(price_term) AS by_price,
        sum(own - item_mean - price_term) AS by_shelf
    FROM facts
    GROUP BY outlet_type
)
SELECT outlet_type, outlets AS outlet_count, total / outlets AS potential_per_outlet,
    (listed / outlets - (SELECT count(*) / count(DISTINCT outlet_id) FROM facts)) * usual AS breadth_effect,
    by_mix / outlets AS mix_effect, by_price / outlets AS price_effect, by_shelf / outlets AS shelf_effect
FROM formats
