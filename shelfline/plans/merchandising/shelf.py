"""Analyses of shelf space against price, and price-based shelf reallocation."""

from pyspark.sql import DataFrame

from shelfline.functions.numbers import ratio
from shelfline.functions.retail import surrogate_key
from shelfline.functions.sql import with_columns, aliased_columns, stack_expr
from shelfline.functions.statistics import correlation, slope
from shelfline.operators.joins import null_safe_join, broadcast_if_small
from shelfline.operators.ordered import OrderedGroups
from shelfline.operators.rows import top_per_group, append_null_row
from shelfline.plans.marts.star import StarSchema

SAMPLE_PER_STRATUM = 50

_HAS_PRICE_AND_SHELF = "item_mrp IS NOT NULL AND item_shelf_fraction IS NOT NULL"


def shelf_price_correlation(star: StarSchema) -> DataFrame:
    """Compute the correlation and regression slope of shelf fraction on price, per category and overall."""
    facts = star.facts_with("item_category").where(_HAS_PRICE_AND_SHELF)
    observations = append_null_row(facts).selectExpr(
        "double(item_mrp) AS x",
        "double(item_shelf_fraction) AS y",
        stack_expr(
            [
                {"scope": "'category'", "category": "item_category"},
                {"scope": "'all'", "category": "string(NULL)"},
            ]
        ),
    )
    stats = observations.groupBy(
        "scope", *aliased_columns(item_category="category")
    ).agg(
        *aliased_columns(
            fact_count="count(x)",
            correlation=correlation("x", "y"),
            slope=slope("x", "y"),
        )
    )
    return stats.where("fact_count > 0 OR scope = 'all'")


def tier_shelf_index(star: StarSchema) -> DataFrame:
    """Compute the ratio of shelf share to listing share for each outlet and price tier."""
    tier_totals = (
        star.facts_with("price_tier")
        .where("item_shelf_fraction > 0")
        .groupBy("outlet_id", "price_tier")
        .agg(*aliased_columns(fact_count="count(*)", shelf="sum(item_shelf_fraction)"))
    )
    shares = tier_totals.select(
        "outlet_id",
        "price_tier",
        "fact_count",
        *aliased_columns(
            listing_share=ratio(
                "fact_count", "sum(fact_count) OVER (PARTITION BY outlet_id)"
            ),
            shelf_share=ratio("shelf", "sum(shelf) OVER (PARTITION BY outlet_id)"),
        ),
    )
    return with_columns(shares, shelf_index=ratio("shelf_share", "listing_share"))


def misaligned_listings(star: StarSchema) -> DataFrame:
    """Find Budget listings with more shelf space than the average Premium listing in the same category and outlet."""
    group_keys = ["outlet_id", "item_category"]
    facts = star.facts_with("item_category", "price_tier").where(
        "item_category IS NOT NULL AND item_shelf_fraction IS NOT NULL"
    )
    premium_totals = (
        facts.where("price_tier = 'Premium'")
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                premium_count="count(*)", premium_shelf="sum(item_shelf_fraction)"
            )
        )
    )
    budget_listings = null_safe_join(
        facts.where("price_tier = 'Budget'"), premium_totals, group_keys
    )
    return budget_listings.where(
        "item_shelf_fraction * premium_count > premium_shelf"
    ).select(
        "outlet_id",
        "item_id",
        "item_category",
        "item_shelf_fraction",
        "premium_count",
        *aliased_columns(premium_avg_shelf=ratio("premium_shelf", "premium_count")),
    )


def scatter_sample(
    star: StarSchema, per_stratum: int = SAMPLE_PER_STRATUM
) -> DataFrame:
    """Return a sample of facts stratified by category and price tier, weighted to represent each stratum.

    The facts with the smallest surrogate keys are selected. The key is a hash, so the sample is pseudo-random
    but deterministic.
    """
    stratum_keys = ["item_category", "price_tier"]
    facts = star.facts_with(*stratum_keys).where(_HAS_PRICE_AND_SHELF)
    keyed = with_columns(facts, fact_key=surrogate_key("item_id", "outlet_id"))
    sample = top_per_group(keyed, stratum_keys, ["fact_key", "item_id"], per_stratum)
    item_counts = star.facts.where(_HAS_PRICE_AND_SHELF).groupBy("item_id").count()
    weights = (
        star.label(item_counts, *stratum_keys)
        .groupBy(*stratum_keys)
        .agg(
            *aliased_columns(
                sample_weight=ratio("sum(count)", f"least(sum(count), {per_stratum})")
            )
        )
    )
    return null_safe_join(sample, weights, stratum_keys).select(
        "item_id",
        "outlet_id",
        *stratum_keys,
        "item_mrp",
        "item_shelf_fraction",
        "sample_weight",
    )


def rebalance_shelves(star: StarSchema) -> DataFrame:
    """Reallocate shelf shares in proportion to price, clamping each between half and twice its old share
    and preserving every outlet's total.

    A listing's new share is factor * price between two breakpoints: the factors at which it meets its lower
    and upper bounds. The outlet's total is therefore piecewise linear in the factor. Running totals give its
    value at each breakpoint, and the target factor is interpolated between the two that bracket it.
    """
    facts = star.facts.where("item_mrp > 0 AND item_shelf_fraction > 0").selectExpr(
        "outlet_id", "item_id", "item_mrp AS price", "item_shelf_fraction AS old_shelf"
    )
    breakpoints = facts.selectExpr(
        "*",
        stack_expr(
            [
                {"is_lower": "true", "factor": "double(old_shelf) / double(price) / 2"},
                {
                    "is_lower": "false",
                    "factor": "double(old_shelf) / double(price) * 2",
                },
            ]
        ),
    )
    ordered = OrderedGroups.of(breakpoints, ["outlet_id"], ["factor", "item_id"])
    running_totals = ordered.with_totals(
        slope="IF(is_lower, price, -price)",
        base="IF(is_lower, -0.5BD, 2BD) * old_shelf",
    ).rows
    # total_base is 1.5 times the old total. Before the first breakpoint the deficit is half the old total.
    surplus = with_columns(
        running_totals,
        surplus="double(running_slope) * factor + double(running_base) - double(total_base) / 3",
    )
    brackets = surplus.groupBy("outlet_id").agg(
        *aliased_columns(
            low="max(factor) FILTER (WHERE surplus <= 0)",
            short_by="-max(surplus) FILTER (WHERE surplus <= 0)",
            high="min(factor) FILTER (WHERE surplus > 0)",
            over_by="min(surplus) FILTER (WHERE surplus > 0)",
        )
    )
    factors = brackets.select(
        "outlet_id",
        *aliased_columns(
            outlet_factor="low + (high - low) * short_by / (short_by + over_by)"
        ),
    )

    new_shelf = "least(greatest(outlet_factor * double(price), double(old_shelf) / 2), double(old_shelf) * 2)"
    return null_safe_join(
        ordered.rows.where("is_lower"), broadcast_if_small(factors), ["outlet_id"]
    ).select(
        "outlet_id",
        "item_id",
        "old_shelf",
        *aliased_columns(
            new_shelf=new_shelf, new_potential=f"double(price) * {new_shelf}"
        ),
    )
