-- uses: raw_known, category_fills
WITH repaired AS (
    SELECT r.*, median_weight, CASE WHEN item_visibility = 0 THEN mean_visibility ELSE item_visibility END AS visibility
    FROM raw_known r
    LEFT JOIN category_fills f ON f.source_table = 'raw_sales' AND f.item_type = r.item_type
)
SELECT
    outlet_identifier,
    count(*) AS row_count,
    count(*) FILTER (item_fat_content IN ('LF', 'low fat', 'reg')) AS fat_fixed,
    count(median_weight) FILTER (item_weight IS NULL) AS weight_filled,
    count(*) - count(outlet_size) AS size_filled,
    count(visibility) FILTER (item_visibility = 0) AS visibility_filled,
    sum(item_mrp * visibility * (item_visibility = 0)::INTEGER) FILTER (item_mrp > 0 AND visibility > 0)
        / sum(item_mrp * visibility) FILTER (item_mrp > 0 AND visibility > 0) AS imputed_potential_share
FROM repaired
GROUP BY outlet_identifier
