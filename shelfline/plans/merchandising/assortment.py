"""Assortment comparisons between outlets."""

from pyspark.sql import DataFrame

from shelfline.functions.numbers import ratio
from shelfline.functions.sql import aliased_columns
from shelfline.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    broadcast_materialised_if_small,
    salted_join,
)
from shelfline.operators.similarity import similar_sets
from shelfline.plans.marts.models import FACT_GRAIN, POTENTIAL
from shelfline.plans.marts.star import StarSchema
from shelfline.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.5
OUTLETS_PER_BLOCK = 256

_PEER_GROUP_COLUMNS = ("outlet_type", "outlet_tier", "group_outlets")


def assortment_gaps(
    star: StarSchema, outlets_per_block: int = OUTLETS_PER_BLOCK
) -> DataFrame:
    """Find items missing from an outlet but listed by at least half of its peer group (same format and city tier).

    Outlets are joined only to these common items, which yields at most two pairs per fact. Peer groups are
    few and large, so the join is salted to split each into blocks of outlets.
    """
    outlets = materialize(_comparable_outlets(star))
    peer_groups = broadcast_materialised_if_small(outlets)
    # Duplicates can only overstate an item's outlet count, so this cheap prefilter safely removes nearly all items.
    row_counts = (
        null_safe_join(star.pairs, peer_groups, ["outlet_id"])
        .groupBy(*_PEER_GROUP_COLUMNS, "item_id")
        .count()
    )
    candidates = broadcast_if_small(
        row_counts.where("2 * count >= group_outlets").select("item_id")
    )
    facts = materialize(star.facts_of(candidates).select(*FACT_GRAIN, POTENTIAL))

    item_stats = (
        null_safe_join(facts, peer_groups, ["outlet_id"])
        .groupBy(*_PEER_GROUP_COLUMNS, "item_id")
        .agg(
            *aliased_columns(
                listing_outlets="count(*)",
                expected_potential=ratio(f"sum({POTENTIAL})", f"count({POTENTIAL})"),
            )
        )
    )
    common_items = item_stats.where(
        "2 * listing_outlets >= group_outlets AND listing_outlets < group_outlets"
    )
    expected_listings = salted_join(
        outlets,
        common_items,
        _PEER_GROUP_COLUMNS,
        "outlet_id",
        f"group_outlets / {outlets_per_block}",
    )
    return expected_listings.join(facts, list(FACT_GRAIN), "left_anti").select(
        "outlet_id", "item_id", "group_outlets", "listing_outlets", "expected_potential"
    )


def similar_outlets(
    star: StarSchema, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all outlet pairs whose assortments have a Jaccard similarity of at least `threshold`."""
    pairs = similar_sets(star.pairs, "outlet_id", "item_id", threshold)
    return pairs.toDF("outlet_a", "outlet_b", "shared_items", "similarity")


def _comparable_outlets(star: StarSchema) -> DataFrame:
    """Return outlets with facts that share a non-null format and city tier with another, plus their peer group size."""
    group_keys = ["outlet_type", "outlet_tier"]
    active_outlets = (
        star.outlets(*group_keys)
        .dropna()
        .join(star.pairs.select("outlet_id").distinct(), "outlet_id", "left_semi")
    )
    group_sizes = active_outlets.groupBy(*group_keys).agg(
        *aliased_columns(group_outlets="count(*)")
    )
    return null_safe_join(
        active_outlets, group_sizes.where("group_outlets > 1"), group_keys
    )
