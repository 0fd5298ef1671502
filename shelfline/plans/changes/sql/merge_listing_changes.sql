-- uses: latest_changes
SELECT * FROM raw_sales ANTI JOIN latest_changes USING (item_identifier, outlet_identifier)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, sent_at, change_type) FROM latest_changes WHERE change_type <> 'delete'
