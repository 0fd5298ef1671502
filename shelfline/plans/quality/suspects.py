"""Detection of likely data entry errors that neither cleaning nor the declared tests catch."""

from pyspark.sql import DataFrame

from shelfline.catalogue import LISTING_KEY
from shelfline.functions.missing import positive_or_null
from shelfline.functions.sql import (
    ascii_lower,
    with_columns,
    literal,
    aliased_columns,
    stack_expr,
)
from shelfline.functions.statistics import mode_from_counts
from shelfline.operators.joins import null_safe_join, broadcast_if_small
from shelfline.operators.ranks import quantiles_from_ranks, value_ranks
from shelfline.operators.rows import union_all
from shelfline.plans.quality.checks import value_counts
from shelfline.sources.scratch import materialize

# Well above normal variation between outlets, and well below a misplaced decimal point or grams entered as kilograms.
OUTLIER_FACTOR = 5
CHECKED_MEASURES = ("item_weight", "item_mrp")


def find_spelling_variants(df: DataFrame) -> DataFrame:
    """Return strings that differ from a more common value in their column only in case or surrounding spaces.

    The models match strings exactly, so each variant appears as a separate item, outlet or category.
    """
    counts_df = union_all(
        [
            value_counts(df, column).select(
                *aliased_columns(column_name=literal(column), variant=column),
                "row_count",
            )
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
    )
    group_keys = ["column_name", "folded"]
    spellings_df = materialize(
        with_columns(counts_df, folded=ascii_lower("trim(variant)"))
    )
    modes_df = spellings_df.groupBy(*group_keys).agg(
        *aliased_columns(
            usual_spelling=mode_from_counts("variant", "row_count"),
            usual_rows="max(row_count)",
            spellings="count(*)",
        )
    )
    joined_df = null_safe_join(
        spellings_df, modes_df.where("spellings > 1"), group_keys
    )
    return joined_df.where("variant <> usual_spelling").drop("folded", "spellings")


def find_outlier_measures(raw_df: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return positive weights and prices that are at least `factor` times, or at most 1 / `factor` of, their
    item's median. Medians are computed only for the few items whose max/min ratio is at least `factor`.
    """
    group_keys = ["column_name", "item_identifier"]
    values_df = (
        raw_df.where("item_identifier IS NOT NULL")
        .selectExpr(
            *LISTING_KEY,
            stack_expr(
                [
                    {
                        "column_name": literal(column),
                        "reported": positive_or_null(column),
                    }
                    for column in CHECKED_MEASURES
                ]
            ),
        )
        .where("reported IS NOT NULL")
    )
    ranges_df = values_df.groupBy(*group_keys).agg(
        *aliased_columns(is_wide=f"max(reported) >= {factor} * min(reported)")
    )
    candidates_df = materialize(
        values_df.join(
            broadcast_if_small(ranges_df.where("is_wide")), group_keys, "left_semi"
        )
    )
    medians_df = quantiles_from_ranks(
        value_ranks(candidates_df, group_keys, "reported"),
        group_keys,
        "reported",
        {"item_median": 0.5},
    )
    outliers_df = null_safe_join(candidates_df, medians_df, group_keys).where(
        f"reported >= {factor} * item_median OR {factor} * reported <= item_median"
    )
    return outliers_df.select(*LISTING_KEY, "column_name", "reported", "item_median")
