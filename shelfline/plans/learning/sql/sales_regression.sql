-- uses: history_known
-- Each coefficient follows from the simple slopes: regress out the other variable, then fit what is left.
WITH simple AS (
    SELECT outlet_type, count(*) AS row_count, avg(p) AS mean_p, avg(v) AS mean_v, avg(s) AS mean_s,
        regr_slope(s, p) AS s_on_p, regr_slope(s, v) AS s_on_v, regr_slope(v, p) AS v_on_p, regr_slope(p, v) AS p_on_v,
        IF(count(DISTINCT p) > 1 AND count(DISTINCT v) > 1 AND 1 - corr(p, v) ^ 2 > 1e-12, 1 - corr(p, v) ^ 2, NULL)
            AS unshared,
        IF(count(DISTINCT s) > 1, (corr(s, p) ^ 2 + corr(s, v) ^ 2 - 2 * corr(s, p) * corr(s, v) * corr(p, v)), NULL)
            AS explained
    FROM (SELECT outlet_type, item_mrp AS p, item_visibility AS v, item_outlet_sales AS s FROM history_known)
    WHERE outlet_type IS NOT NULL AND s IS NOT NULL AND p > 0 AND v > 0
    GROUP BY outlet_type
    HAVING count(*) >= 10
), fitted AS (
    SELECT *, (s_on_p - s_on_v * v_on_p) / unshared AS price_coef, (s_on_v - s_on_p * p_on_v) / unshared AS visibility_coef
    FROM simple
)
SELECT outlet_type, row_count, mean_s - price_coef * mean_p - visibility_coef * mean_v AS intercept,
    price_coef, visibility_coef, explained / unshared AS r_squared
FROM fitted
