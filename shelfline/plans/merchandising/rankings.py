"""Item and outlet rankings by potential, and aggregations of potential across dimensions."""

from pyspark.sql import DataFrame

from shelfline.catalogue import SALES_COLUMN
from shelfline.functions.missing import finite_or_null
from shelfline.functions.numbers import percent, ratio
from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.functions.statistics import correlation
from shelfline.operators.joins import null_safe_join, broadcast_if_small
from shelfline.operators.ordered import OrderedGroups
from shelfline.operators.ranks import quantiles_from_ranks, value_ranks
from shelfline.operators.rows import top_per_group
from shelfline.plans.marts.models import FACT_GRAIN, POTENTIAL
from shelfline.plans.marts.star import StarSchema
from shelfline.session import run_parallel_or_raise
from shelfline.sources.scratch import materialize

TOP_ITEM_COUNT = 10
# The percentages of total potential at which classes B and C begin.
CLASS_B_THRESHOLD_PCT = 80
CLASS_C_THRESHOLD_PCT = 95

# One in this many listings is sampled and ranked first, to get a lower bound on each outlet's top-N potential.
_LISTINGS_PER_PROBE = 8
_TOTAL_POTENTIAL = f"cast(coalesce(sum({POTENTIAL}), 0) AS decimal(38, 4))"


def top_items_per_outlet(star: StarSchema, top_n: int = TOP_ITEM_COUNT) -> DataFrame:
    """Return each outlet's top listings by potential, breaking ties by ascending item_id."""
    facts = _prefilter_top_candidates(star, top_n)
    # Doubles compare much faster than wide decimals, so the decimal is used only as a tiebreaker.
    top_listings = top_per_group(
        facts,
        ["outlet_id"],
        [f"double({POTENTIAL}) DESC", f"{POTENTIAL} DESC", "item_id"],
        top_n,
    )
    return star.label(top_listings, "price_tier").select(
        "outlet_id", "place", "item_id", "price_tier", POTENTIAL
    )


def _prefilter_top_candidates(star: StarSchema, top_n: int) -> DataFrame:
    """Filter out most facts outside their outlet's top N, without losing any top-N row.

    In a large chain each task holds only a few facts per outlet, so a per-task limit would still shuffle nearly all
    of them. Instead, the Nth highest potential in a sample of an outlet's facts serves as a safe lower bound.
    """
    has_potential = f"{POTENTIAL} IS NOT NULL"
    facts = star.facts.where(has_potential)
    sample = star.some_facts(_LISTINGS_PER_PROBE).where(has_potential)
    potentials = sample.select(
        "outlet_id", *aliased_columns(at_least=f"double({POTENTIAL})")
    )
    lower_bounds = (
        top_per_group(potentials, ["outlet_id"], ["at_least DESC"], top_n)
        .where(f"place = {top_n}")
        .drop("place")
    )
    with_bounds = null_safe_join(
        facts, broadcast_if_small(lower_bounds), ["outlet_id"], "left"
    )
    return with_bounds.where(
        f"at_least IS NULL OR double({POTENTIAL}) >= at_least"
    ).drop("at_least")


def outlet_scorecard(star: StarSchema) -> DataFrame:
    """Report each outlet's breadth, Premium share and potential, with its rank in its format and the format median."""
    totals = (
        star.facts_with("price_tier")
        .groupBy("outlet_id")
        .agg(
            *aliased_columns(
                catalog_breadth="count(*)",
                premium_pct=percent("count_if(price_tier = 'Premium')", "count(*)"),
                total_potential=_TOTAL_POTENTIAL,
            )
        )
    )
    outlets = materialize(star.label(totals, "outlet_type"))
    ranks = value_ranks(outlets, ["outlet_type"], "total_potential")
    medians = quantiles_from_ranks(
        ranks, ["outlet_type"], "total_potential", {"type_median": 0.5}
    )
    ranked = null_safe_join(outlets, ranks, ["outlet_type", "total_potential"])
    return null_safe_join(ranked, medians, ["outlet_type"]).selectExpr(
        "outlet_id",
        "outlet_type",
        "catalog_breadth",
        "premium_pct",
        "total_potential",
        "1 + total_copies - running_copies AS type_rank",
        "type_median",
    )


def abc_classes(star: StarSchema) -> DataFrame:
    """Rank items with positive potential, highest first, and classify each by the cumulative share before it."""
    item_totals = (
        star.facts.groupBy("item_id")
        .agg(*aliased_columns(amount=_TOTAL_POTENTIAL))
        .where("amount > 0")
    )
    ordered = OrderedGroups.of(
        with_columns(item_totals, descending="-amount"), [], ["descending", "item_id"]
    )
    scaled_preceding_total = "100 * (running_amount - amount)"
    return ordered.with_totals(items="1", amount="amount").rows.select(
        "item_id",
        *aliased_columns(
            total_potential="amount",
            place="running_items",
            cumulative_share=ratio("running_amount", "total_amount"),
            abc_class=f"CASE WHEN {scaled_preceding_total} < {CLASS_B_THRESHOLD_PCT} * total_amount THEN 'A' "
            f"WHEN {scaled_preceding_total} < {CLASS_C_THRESHOLD_PCT} * total_amount THEN 'B' ELSE 'C' END",
        ),
    )


def potential_cube(star: StarSchema) -> DataFrame:
    """Cube fact count, distinct items and potential by category, price tier, format and city tier (16 grouping sets).

    A distinct count in a cube would shuffle every fact sixteen times. Instead each item is flagged in
    exactly one of its cells per format, per city tier and overall, which makes the item counts additive.
    """
    product_attributes = ("item_category", "price_tier")
    outlet_attributes = ("outlet_type", "outlet_tier")
    item_cells = (
        star.facts_with(*outlet_attributes)
        .groupBy("item_id", *outlet_attributes)
        .agg(*aliased_columns(fact_count="count(*)", potential=f"sum({POTENTIAL})"))
    )
    # Each window partition holds one row per format and city tier, regardless of how many outlets list the item.
    flagged = with_columns(
        item_cells.repartition("item_id"),
        first_overall="row_number() OVER (PARTITION BY item_id ORDER BY outlet_type, outlet_tier) = 1",
        first_of_type="row_number() OVER (PARTITION BY item_id, outlet_type ORDER BY outlet_tier) = 1",
        first_of_tier="row_number() OVER (PARTITION BY item_id, outlet_tier ORDER BY outlet_type) = 1",
    )
    cells = (
        flagged.join(star.products(*product_attributes), "item_id")
        .groupBy(*product_attributes, *outlet_attributes)
        .agg(
            *aliased_columns(
                fact_count="sum(fact_count)",
                potential="sum(potential)",
                items="array(count(*), count_if(first_of_type), count_if(first_of_tier), count_if(first_overall))",
            )
        )
    )
    # The two lowest bits of the grouping id show which outlet attributes are rolled up, and so which count applies.
    cube = cells.cube(*product_attributes, *outlet_attributes).agg(
        *aliased_columns(
            rolled_up="int(grouping_id())",
            fact_count="sum(fact_count)",
            skus="sum(items[int(grouping_id() & 3)])",
            total_potential="cast(coalesce(sum(potential), 0) AS decimal(38, 4))",
        )
    )
    return cube.select(
        "rolled_up",
        *product_attributes,
        *outlet_attributes,
        "fact_count",
        "skus",
        "total_potential",
    )


def potential_vs_sales(star: StarSchema, history: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlation of potential with recorded sales, per outlet format."""
    sales = history.select(
        *aliased_columns(
            item_id="item_identifier",
            outlet_id="outlet_identifier",
            sales=finite_or_null(SALES_COLUMN),
        )
    )
    facts = star.facts.select(*FACT_GRAIN, *aliased_columns(potential=POTENTIAL))
    matched = null_safe_join(sales.dropna(), facts.dropna(), FACT_GRAIN)
    observations = materialize(
        star.label(matched, "outlet_type").select("outlet_type", "potential", "sales")
    )

    def compute_average_ranks(column: str) -> DataFrame:
        return value_ranks(observations, ["outlet_type"], column).selectExpr(
            "outlet_type", column, f"running_copies - (copies - 1) / 2 AS {column}_rank"
        )

    ranks_by_column = run_parallel_or_raise(
        observations.sparkSession,
        {
            "potential": lambda: compute_average_ranks("potential"),
            "sales": lambda: compute_average_ranks("sales"),
        },
    )
    for column, ranks in ranks_by_column.items():
        observations = null_safe_join(observations, ranks, ["outlet_type", column])
    return observations.groupBy("outlet_type").agg(
        *aliased_columns(
            observations="count(*)",
            pearson=correlation("double(potential)", "sales"),
            spearman=correlation("potential_rank", "sales_rank"),
        )
    )
