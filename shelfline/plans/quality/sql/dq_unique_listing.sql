-- uses: raw_known
SELECT
    item_identifier AS item_id, outlet_identifier AS outlet_id, count(*) AS row_count,
    count(DISTINCT (item_mrp, item_visibility)) AS version_count, min(item_mrp) AS min_mrp, max(item_mrp) AS max_mrp
FROM raw_known
WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL
GROUP BY item_identifier, outlet_identifier
HAVING count(*) > 1
