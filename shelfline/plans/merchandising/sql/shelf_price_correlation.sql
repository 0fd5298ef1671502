-- uses: wide_facts
SELECT
    IF(grouping(item_category) = 1, 'all', 'category') AS scope, item_category, count(*) AS fact_count,
    CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT shelf) > 1 THEN corr(price, shelf) END AS correlation,
    CASE WHEN count(DISTINCT price) > 1 THEN regr_slope(shelf, price) END AS slope
FROM wide_facts
WHERE price IS NOT NULL AND shelf IS NOT NULL
GROUP BY ROLLUP (item_category)
