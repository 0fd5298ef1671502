-- uses: wide_facts
SELECT *, shelf_share / listing_share AS shelf_index
FROM (
    SELECT outlet_id, price_tier, count(*) AS fact_count,
        count(*) / sum(count(*)) OVER (PARTITION BY outlet_id) AS listing_share,
        sum(shelf) / sum(sum(shelf)) OVER (PARTITION BY outlet_id) AS shelf_share
    FROM wide_facts
    WHERE shelf > 0
    GROUP BY outlet_id, price_tier
)
