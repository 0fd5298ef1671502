-- uses: wide_facts
SELECT outlet_id, (row_number() OVER (PARTITION BY outlet_id ORDER BY potential DESC, item_id))::INTEGER AS place,
    item_id, price_tier, potential AS weighted_revenue_potential
FROM wide_facts
WHERE potential IS NOT NULL
QUALIFY place <= 10
