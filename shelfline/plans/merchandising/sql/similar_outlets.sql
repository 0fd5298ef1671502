WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY outlet) AS breadth
    FROM (SELECT DISTINCT outlet_identifier AS outlet, item_identifier AS item FROM raw_sales)
    WHERE outlet IS NOT NULL AND item IS NOT NULL
)
SELECT a.outlet AS outlet_a, b.outlet AS outlet_b, count(*) AS shared_items,
    count(*) / (a.breadth + b.breadth - count(*)) AS similarity
FROM listed a JOIN listed b ON a.item = b.item AND a.outlet < b.outlet
GROUP BY a.outlet, b.outlet, a.breadth, b.breadth
HAVING similarity >= 0.5
