-- uses: price_tier_breakdown
SELECT price_tier, skus, 100 * skus / sum(skus) OVER () AS sku_pct FROM price_tier_breakdown
