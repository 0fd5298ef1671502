-- uses: outlet_profile
SELECT outlet_type, sum(coalesce(total_potential, 0)) AS total_potential
FROM outlet_profile
WHERE outlet_type IS NOT NULL
GROUP BY outlet_type
