-- uses: raw_without_gaps
SELECT coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_count, row_count - distinct_count AS duplicate_count,
    count(*) FILTER (n > 1) AS repeated_count, coalesce(max(n), 0) AS max_copies
FROM (SELECT *, count(*) AS n FROM raw_without_gaps GROUP BY ALL)
