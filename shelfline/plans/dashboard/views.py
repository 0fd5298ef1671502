"""Chart tables derived from the seven dashboard datasets.

They sum values that are already rounded in the datasets, so that every chart matches the table
shown beside it. Rows with a null label are excluded, and null amounts are treated as zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.catalogue import PRICE_TIERS
from shelfline.functions.numbers import percent
from shelfline.functions.sql import literal, aliased_columns, stack_expr
from shelfline.plans.marts.star import StarSchema

TOP_CATEGORY_COUNT = 10

_TOTAL_POTENTIAL = "coalesce(sum(total_potential), 0D)"


def outlet_type_totals(outlet_profile: DataFrame) -> DataFrame:
    """Return total potential per outlet type, in ascending order."""
    by_type = outlet_profile.where("outlet_type IS NOT NULL").groupBy("outlet_type")
    return by_type.agg(*aliased_columns(total_potential=_TOTAL_POTENTIAL)).orderBy(
        "total_potential", "outlet_type"
    )


def tier_outlet_pivot(tier_by_outlet: DataFrame) -> DataFrame:
    """Pivot total potential, with city tiers as rows and price tiers as columns."""
    by_city_tier = tier_by_outlet.where("outlet_tier IS NOT NULL").groupBy(
        "outlet_tier"
    )
    pivoted = (
        by_city_tier.pivot("price_tier", list(PRICE_TIERS))
        .sum("total_potential")
        .fillna(0.0)
    )
    return pivoted.toDF(
        "outlet_tier", *(tier.lower().replace("-", "_") for tier in PRICE_TIERS)
    )


def top_categories(
    revenue_by_category: DataFrame, top_n: int = TOP_CATEGORY_COUNT
) -> DataFrame:
    """Return the top categories by potential, ranked from 1. Ties are broken by name, ascending."""
    sorted_expr = "array_sort(collect_list(struct(-total_potential, item_category, total_potential)))"
    ranked = _top_category_totals(revenue_by_category, top_n).selectExpr(
        f"posexplode({sorted_expr}) AS (position, leader)"
    )
    return ranked.selectExpr(
        "position + 1 AS place", "leader.item_category", "leader.total_potential"
    )


def top_category_segments(
    revenue_by_category: DataFrame, top_n: int = TOP_CATEGORY_COUNT
) -> DataFrame:
    """Return the price-tier rows for the top categories by potential."""
    return revenue_by_category.join(
        _top_category_totals(revenue_by_category, top_n), "item_category", "left_semi"
    )


def items_per_tier(star: StarSchema) -> DataFrame:
    """Count distinct listed items per price tier. Unlike the tier breakdown, this needs no fact measures."""
    listed_items = star.products("price_tier").join(
        star.pairs.select("item_id").distinct(), "item_id", "left_semi"
    )
    return listed_items.groupBy("price_tier").agg(*aliased_columns(skus="count(*)"))


def tier_sku_share(tiers: DataFrame) -> DataFrame:
    """Compute each price tier's percentage of SKUs. Expects one row per tier, with price_tier and skus."""
    sku_aggs = {
        f"skus_{i}": f"sum(skus) FILTER (WHERE price_tier = {literal(tier)})"
        for i, tier in enumerate(PRICE_TIERS)
    }
    shares = tiers.agg(*aliased_columns(all_skus="sum(skus)", **sku_aggs)).selectExpr(
        stack_expr(
            [
                {
                    "price_tier": literal(tier),
                    "skus": column,
                    "sku_pct": percent(column, "all_skus"),
                }
                for tier, column in zip(PRICE_TIERS, sku_aggs)
            ]
        )
    )
    return shares.where("skus IS NOT NULL")


def _top_category_totals(revenue_by_category: DataFrame, top_n: int) -> DataFrame:
    by_category = revenue_by_category.where("item_category IS NOT NULL").groupBy(
        "item_category"
    )
    totals = by_category.agg(*aliased_columns(total_potential=_TOTAL_POTENTIAL))
    return totals.orderBy(F.desc("total_potential"), "item_category").limit(top_n)
