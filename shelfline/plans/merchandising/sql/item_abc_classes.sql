-- uses: wide_facts
WITH ranked AS (
    SELECT item_id, sum(potential) AS total_potential, row_number() OVER best_first AS place,
        sum(sum(potential)) OVER best_first AS so_far, sum(sum(potential)) OVER () AS overall
    FROM wide_facts
    GROUP BY item_id
    HAVING sum(potential) > 0
    WINDOW best_first AS (ORDER BY sum(potential) DESC, item_id)
)
SELECT item_id, total_potential, place, so_far / overall AS cumulative_share,
    CASE WHEN 5 * (so_far - total_potential) < 4 * overall THEN 'A'
         WHEN 20 * (so_far - total_potential) < 19 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
