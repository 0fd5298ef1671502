-- uses: wide_facts
SELECT item_id, outlet_id, item_category, price_tier, price AS item_mrp, shelf AS item_shelf_fraction,
    count(*) OVER stratum / least(count(*) OVER stratum, 50) AS sample_weight
FROM wide_facts
WHERE price IS NOT NULL AND shelf IS NOT NULL
WINDOW stratum AS (PARTITION BY item_category, price_tier)
QUALIFY row_number() OVER (stratum ORDER BY md5(concat(item_id, '|', outlet_id)), item_id) <= 50
