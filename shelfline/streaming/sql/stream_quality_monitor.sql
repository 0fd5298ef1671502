SELECT
    make_timestamp(epoch_us(changed_at))::DATE AS change_day,
    count(*) AS change_count,
    sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (sent_at > changed_at + INTERVAL 3600 SECOND) AS late_count,
    count(*) FILTER (NOT is_upsert) AS delete_count,
    count(*) FILTER (is_upsert AND isfinite(item_weight) IS NOT TRUE) AS missing_weight,
    count(*) FILTER (is_upsert AND regexp_full_match(coalesce(outlet_size, ''), ' *|NaN')) AS missing_size,
    count(*) FILTER (is_upsert AND item_visibility = 0) AS zero_visibility,
    count(*) FILTER (is_upsert AND coalesce(item_fat_content, '') NOT IN ('Low Fat', 'Regular', 'LF', 'low fat', 'reg'))
        AS bad_fat_label
FROM (SELECT *, change_type <> 'delete' AS is_upsert, count(*) AS deliveries FROM listing_changes GROUP BY ALL)
GROUP BY change_day
