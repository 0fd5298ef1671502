-- uses: parsed_lines, raw_known
WITH delivered AS (
    SELECT item_identifier, outlet_identifier, min(item_mrp) AS new_price, min(item_visibility) AS new_visibility,
        true AS is_new
    FROM parsed_lines
    WHERE reject_reason IS NULL AND item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL
    GROUP BY ALL
), standing AS (
    SELECT item_identifier, outlet_identifier, min(item_mrp) AS old_price, min(item_visibility) AS old_visibility,
        true AS is_old
    FROM raw_known
    WHERE item_identifier IS NOT NULL AND outlet_identifier IN (SELECT outlet_identifier FROM delivered)
    GROUP BY ALL
)
SELECT item_identifier, outlet_identifier,
    CASE WHEN is_old IS NULL THEN 'added' WHEN is_new IS NULL THEN 'removed' ELSE 'changed' END AS diff_kind,
    old_price, new_price, old_visibility, new_visibility
FROM standing FULL JOIN delivered USING (item_identifier, outlet_identifier)
WHERE diff_kind <> 'changed' OR old_price IS DISTINCT FROM new_price OR old_visibility IS DISTINCT FROM new_visibility
