"""Exact set similarity join that avoids comparing all pairs.

Uses prefix filtering (Chaudhuri et al., 2006; Bayardo et al., 2007). With elements ordered by ascending
frequency, two similar sets must share one of their rarest elements. Only those are joined, and
high-frequency elements are checked just for the few remaining candidate pairs.
"""

from pyspark.sql import DataFrame

from shelfline.functions.numbers import ratio
from shelfline.functions.sql import with_columns, literal, aliased_columns
from shelfline.operators.joins import null_safe_join, broadcast_if_small, salted_join
from shelfline.operators.rows import union_all
from shelfline.sources.scratch import materialize

# Fraction of the longest safe suffix to exclude from the join. Below 1, a candidate pair must share many
# rare elements instead of one, which prunes chance matches before the expensive verification step.
SUFFIX_FRACTION = 0.8
# An element in the prefix of more sets than this is salted, so that its join is split across tasks.
SETS_PER_BLOCK = 256


def similar_sets(
    df: DataFrame,
    set_id_col: str,
    element_col: str,
    threshold: float,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the pairs of set IDs, `left` < `right`, with a Jaccard `similarity` of at least
    `threshold`, and their intersection size as `shared`. Nulls and duplicate rows are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    deduplicated = (
        df.select(*aliased_columns(owner=set_id_col, element=element_col))
        .dropna()
        .distinct()
    )
    frequencies = deduplicated.groupBy("element").agg(
        *aliased_columns(frequency="count(*)")
    )
    members = materialize(null_safe_join(deduplicated, frequencies, ["element"]))
    candidates = materialize(_find_candidate_pairs(members, threshold, sets_per_block))

    # Shared elements with a frequency up to `counted_to` are already counted, so look up only the more frequent ones.
    non_unique_members = members.where("frequency > 1")
    left_elements = (
        non_unique_members.withColumnRenamed("owner", "left")
        .join(candidates, "left")
        .where("frequency > counted_to")
    )
    shared_elements = left_elements.join(
        non_unique_members.selectExpr("owner AS right", "element"),
        ["right", "element"],
        "left_semi",
    )
    overlaps = union_all(
        [candidates, shared_elements.selectExpr("left", "right", "1L AS shared")]
    ).groupBy("left", "right")
    scored = overlaps.agg(
        *aliased_columns(
            shared="sum(shared)",
            similarity=ratio("sum(shared)", "max(both_sizes) - sum(shared)"),
        )
    )
    return scored.where(f"similarity >= {literal(float(threshold))}")


def _compute_prefixes(members: DataFrame, threshold: float) -> DataFrame:
    """Return each set's size, the highest element frequency in its prefix, and its suffix length.

    Elements with equal frequency are never split between prefix and suffix. The window can therefore run over
    a set's distinct frequencies, of which there are at most sqrt(2 * rows), instead of over its elements.
    """
    frequency_counts = with_columns(
        members.groupBy("owner", "frequency").count(),
        size="sum(count) OVER (PARTITION BY owner)",
        remaining="sum(count) OVER (PARTITION BY owner ORDER BY frequency DESC)",
    )
    prefix_counts = frequency_counts.where(
        f"remaining > size * {literal(SUFFIX_FRACTION * threshold)}"
    )
    return prefix_counts.groupBy("owner").agg(
        *aliased_columns(
            size="max(size)",
            prefix_end="max(frequency)",
            suffix="min(remaining - count)",
        )
    )


def _find_candidate_pairs(
    members: DataFrame, threshold: float, sets_per_block: int
) -> DataFrame:
    """Return the pairs whose overlap upper bound (prefix overlap plus suffix length) could meet the threshold."""
    prefixes = broadcast_if_small(_compute_prefixes(members, threshold))
    prefix_elements = null_safe_join(
        members.where("frequency > 1"), prefixes, ["owner"]
    ).where("frequency <= prefix_end")
    set_stats = "struct(size, prefix_end, suffix)"
    left = prefix_elements.select(
        "element", "frequency", *aliased_columns(left="owner", a=set_stats)
    )
    right = prefix_elements.select(
        "element", "frequency", *aliased_columns(right="owner", b=set_stats)
    )

    # Relax the threshold slightly so that rounding error never drops a valid pair. The final check is exact.
    relaxed_threshold = literal(threshold * (1 - 1e-9))
    prefix_matches = salted_join(
        left, right, ["element", "frequency"], "left", f"frequency / {sets_per_block}"
    ).where(
        f"left < right AND least(a.size, b.size) >= {relaxed_threshold} * greatest(a.size, b.size)"
    )
    pairs = prefix_matches.groupBy("left", "right").agg(
        *aliased_columns(
            shared="count(*)",
            counted_to="max(least(a.prefix_end, b.prefix_end))",
            both_sizes="max(a.size + b.size)",
            at_most="count(*) + max(IF(a.prefix_end <= b.prefix_end, a.suffix, b.suffix))",
        )
    )
    return pairs.where(f"at_most >= {relaxed_threshold} * (both_sizes - at_most)").drop(
        "at_most"
    )
