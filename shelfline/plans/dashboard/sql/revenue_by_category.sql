-- uses: wide_facts
SELECT item_category, price_tier, round(sum(potential))::DOUBLE AS total_potential FROM wide_facts GROUP BY ALL
