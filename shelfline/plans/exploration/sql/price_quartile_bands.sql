-- uses: raw_known
WITH bands AS (
    SELECT band::INTEGER AS band, edges[band] AS low_price, edges[band + 1] AS high_price
    FROM (SELECT quantile_cont(item_mrp, [0, 0.25, 0.5, 0.75, 1]) AS edges FROM raw_known), range(1, 5) b(band)
    WHERE edges IS NOT NULL
)
SELECT band, low_price, high_price, count(item_mrp) AS row_count, count(DISTINCT item_identifier) AS skus
FROM bands LEFT JOIN raw_known ON item_mrp <= high_price AND (band = 1 OR item_mrp > low_price)
GROUP BY band, low_price, high_price
