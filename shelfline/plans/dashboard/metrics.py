"""Aggregations that produce the dashboard's datasets.

Every item has exactly one category and one price tier, so the facts are aggregated to one row per item
before the join with the product dimension, and item counts can be summed without a distinct count.
Datasets that are computed together can share one product join instead: see `segmented_facts`.
They can also share one aggregation of the facts by outlet group: see `outlet_group_totals`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.catalogue import PRICE_TIERS
from shelfline.functions.numbers import ratio, rounded_ratio, round_to_whole
from shelfline.functions.sql import with_columns, literal, literals, aliased_columns
from shelfline.functions.statistics import distinct_estimate
from shelfline.operators.joins import null_safe_join, broadcast_if_small
from shelfline.operators.rows import count_distinct_per_group, combine_single_rows
from shelfline.plans.marts.models import POTENTIAL, POTENTIAL_FACTORS, with_potential
from shelfline.plans.marts.star import PRODUCT_ATTRIBUTES, StarSchema
from shelfline.sources.scratch import materialize

# Narrow fact rows compress so well that partitions sized by shuffle bytes would be too large to sort in memory.
_FACTS_PER_TASK = 1_000_000

# These sums and counts are exact and additive, so they can be rolled up any number of times.
_FACT_AGGREGATES = {
    "fact_count": "count(*)",
    "potential": f"sum({POTENTIAL})",
    "price_sum": "sum(item_mrp)",
    "price_count": "count(item_mrp)",
    "shelf_sum": "sum(item_shelf_fraction)",
    "shelf_count": "count(item_shelf_fraction)",
}
_ROLLUP_AGGREGATES = {
    "skus": "count(*)",
    **{measure: f"sum({measure})" for measure in _FACT_AGGREGATES},
}
_OUTLET_GROUP_COLUMNS = ("outlet_type", "outlet_tier", "outlet_size")
_KPI_COLUMNS = (
    "total_skus",
    "total_outlets",
    "total_potential",
    "pct_premium",
    "pct_budget",
    "total_categories",
)

_TOTAL_POTENTIAL = round_to_whole("sum(potential)")
_MEAN_PRICE = rounded_ratio("sum(price_sum)", "sum(price_count)", 2)
_MEAN_SHELF = rounded_ratio("sum(shelf_sum)", "sum(shelf_count)", 4)


def segmented_facts(star: StarSchema, fact_count: int) -> DataFrame:
    """Return each fact's category, tier, price, shelf fraction and potential. `first_of_item` flags one row per item.

    The rows are materialized so that several datasets can share one product join. With identifiers dropped and rows
    sorted by price, they compress to a few bytes each. `fact_count` only determines the number of partitions.
    """
    num_partitions = max(
        fact_count // _FACTS_PER_TASK + 1, star.spark.sparkContext.defaultParallelism
    )
    by_item = star.facts.select("item_id", *POTENTIAL_FACTORS).repartition(
        num_partitions, "item_id"
    )
    flagged = with_columns(
        by_item,
        first_of_item="row_number() OVER (PARTITION BY item_id ORDER BY item_mrp) = 1",
    )
    enriched = flagged.join(star.products(*PRODUCT_ATTRIBUTES), "item_id").drop(
        "item_id"
    )
    return with_potential(
        materialize(enriched.sortWithinPartitions(*PRODUCT_ATTRIBUTES, "item_mrp"))
    )


def segment_totals(
    star: StarSchema, *attributes: str, segmented: DataFrame | None = None
) -> DataFrame:
    """Aggregate item counts and fact totals by product attributes, which default to category and price tier.

    Pass the result of `segmented_facts` as `segmented` to skip the product join.
    """
    attributes = attributes or PRODUCT_ATTRIBUTES
    if segmented is not None:
        return segmented.groupBy(*attributes).agg(
            *aliased_columns(skus="count_if(first_of_item)", **_FACT_AGGREGATES)
        )
    per_item = star.facts.groupBy("item_id").agg(*aliased_columns(**_FACT_AGGREGATES))
    enriched = per_item.join(star.products(*attributes), "item_id")
    return enriched.groupBy(*attributes).agg(*aliased_columns(**_ROLLUP_AGGREGATES))


def outlet_group_totals(star: StarSchema) -> DataFrame:
    """Aggregate facts by outlet type, city tier, size and price tier. `changed_facts` counts upserted facts."""
    group_cols = (*_OUTLET_GROUP_COLUMNS, "price_tier")
    facts = star.facts_with(*group_cols)
    changed_count_expr = "count(change_id)" if "change_id" in facts.columns else "0L"
    return facts.groupBy(*group_cols).agg(
        *aliased_columns(**_FACT_AGGREGATES, changed_facts=changed_count_expr)
    )


def executive_kpis(star: StarSchema, segments: DataFrame) -> DataFrame:
    """Compute the executive KPIs as a single row. The tier percentages count facts, not items."""
    item_kpis = segments.agg(
        *aliased_columns(
            total_skus="coalesce(sum(skus), 0)",
            total_potential=_TOTAL_POTENTIAL,
            pct_premium=_tier_percent_sql("Premium"),
            pct_budget=_tier_percent_sql("Budget"),
            total_categories="count(DISTINCT item_category)",
        )
    )
    outlet_kpis = star.pairs.agg(
        *aliased_columns(total_outlets="count(DISTINCT outlet_id)")
    )
    return combine_single_rows([item_kpis, outlet_kpis]).select(*_KPI_COLUMNS)


def approximate_kpis(star: StarSchema) -> DataFrame:
    """Compute the executive KPIs with approximate distinct counts. Outlets are sketched map-side, without a shuffle."""
    per_item = star.facts.groupBy("item_id").agg(*aliased_columns(**_FACT_AGGREGATES))
    item_kpis = per_item.join(
        star.products("item_category", "price_tier"), "item_id"
    ).agg(
        *aliased_columns(
            total_skus=distinct_estimate("item_id"),
            total_potential=_TOTAL_POTENTIAL,
            pct_premium=_tier_percent_sql("Premium"),
            pct_budget=_tier_percent_sql("Budget"),
            total_categories=distinct_estimate("item_category"),
        )
    )
    outlet_kpis = star.pairs.agg(
        *aliased_columns(total_outlets=distinct_estimate("outlet_id"))
    )
    return combine_single_rows([item_kpis, outlet_kpis]).select(*_KPI_COLUMNS)


def price_tier_breakdown(segments: DataFrame) -> DataFrame:
    """Return item count, potential and mean price per price tier, cheapest tier first."""
    tiers = segments.groupBy("price_tier").agg(
        *aliased_columns(
            skus="sum(skus)", revenue_potential=_TOTAL_POTENTIAL, avg_mrp=_MEAN_PRICE
        )
    )
    return tiers.orderBy(
        F.expr(f"array_position(array({literals(PRICE_TIERS)}), price_tier)")
    )


def shelf_by_category(segments: DataFrame) -> DataFrame:
    """Return mean shelf fraction, mean price, item count and potential per category, most visible first."""
    categories = segments.groupBy("item_category").agg(
        *aliased_columns(
            avg_shelf=_MEAN_SHELF,
            avg_mrp=_MEAN_PRICE,
            skus="sum(skus)",
            total_potential=_TOTAL_POTENTIAL,
        )
    )
    return categories.orderBy(F.desc("avg_shelf"), "item_category")


def revenue_by_category(segments: DataFrame) -> DataFrame:
    """Return potential per category and price tier, highest first."""
    rounded = segments.select(
        "item_category",
        "price_tier",
        *aliased_columns(total_potential=round_to_whole("potential")),
    )
    return rounded.orderBy(F.desc("total_potential"), "item_category", "price_tier")


def category_efficiency(segments: DataFrame) -> DataFrame:
    """Return potential per item for each category, using the same rounded amounts as `revenue_by_category`."""
    categories = (
        segments.where("item_category IS NOT NULL")
        .groupBy("item_category")
        .agg(
            *aliased_columns(
                total_potential=f"coalesce(sum({round_to_whole('potential')}), 0D)",
                skus="sum(skus)",
                avg_shelf=_MEAN_SHELF,
            )
        )
    )
    return with_columns(categories, efficiency=ratio("total_potential", "skus"))


def shelf_scatter(star: StarSchema, segmented: DataFrame | None = None) -> DataFrame:
    """Return mean shelf fraction per category, price and tier, for the price vs. shelf space scatter plot."""
    mean_shelf = rounded_ratio(
        "sum(item_shelf_fraction)", "count(item_shelf_fraction)", 4
    )
    facts = star.facts_with(*PRODUCT_ATTRIBUTES) if segmented is None else segmented
    grouped = facts.groupBy("item_category", "item_mrp", "price_tier")
    return grouped.agg(*aliased_columns(avg_shelf=mean_shelf)).select(
        "item_category", "item_mrp", "avg_shelf", "price_tier"
    )


def outlet_profile(star: StarSchema, totals: DataFrame | None = None) -> DataFrame:
    """Return mean price, distinct item count, potential and mean shelf fraction per outlet type, city tier and size.

    The facts are aggregated map-side unless the result of `outlet_group_totals` is passed as `totals`. For the
    distinct count, each item is shuffled with a bitmask holding one bit per group.
    """
    group_cols = _OUTLET_GROUP_COLUMNS
    outlets = star.outlets(*group_cols)
    if totals is None:
        outlets = broadcast_if_small(outlets)
        totals = (
            null_safe_join(star.facts, outlets, ["outlet_id"])
            .groupBy(*group_cols)
            .agg(*aliased_columns(**_FACT_AGGREGATES))
        )
    groups = broadcast_if_small(
        with_columns(
            outlets.select(*group_cols).distinct(),
            group_no="monotonically_increasing_id()",
        )
    )
    pairs = null_safe_join(
        null_safe_join(star.pairs, outlets, ["outlet_id"]), groups, group_cols
    )
    item_counts = count_distinct_per_group(pairs, "group_no", "item_id")
    profile = (
        null_safe_join(totals, groups, group_cols)
        .join(item_counts, "group_no")
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                avg_mrp=_MEAN_PRICE,
                catalog_breadth="max(distinct_count)",
                total_potential=_TOTAL_POTENTIAL,
                avg_shelf=_MEAN_SHELF,
            )
        )
    )
    return profile.orderBy(F.desc("total_potential"), *group_cols)


def tier_by_outlet(star: StarSchema, totals: DataFrame | None = None) -> DataFrame:
    """Return potential per city tier and price tier, reusing the result of `outlet_group_totals` if provided."""
    group_cols = ("outlet_tier", "price_tier")
    amounts = (
        with_columns(star.facts_with(*group_cols), potential=POTENTIAL)
        if totals is None
        else totals
    )
    tiers = amounts.groupBy(*group_cols).agg(
        *aliased_columns(total_potential=_TOTAL_POTENTIAL)
    )
    return tiers.orderBy(F.asc_nulls_last("outlet_tier"), "price_tier")


def _tier_percent_sql(tier: str) -> str:
    return rounded_ratio(
        f"100 * sum(IF(price_tier = {literal(tier)}, fact_count, 0))",
        "sum(fact_count)",
        1,
    )
