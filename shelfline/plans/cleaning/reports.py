"""Reports on the effect of each repair. They aggregate first and look up fill values afterwards."""

from pyspark.sql import DataFrame

from shelfline.catalogue import FAT_LABELS, UNKNOWN_SIZE
from shelfline.functions.missing import (
    non_blank_or_null,
    finite_or_null,
    positive_or_null,
)
from shelfline.functions.numbers import ratio
from shelfline.functions.retail import normalise_fat_label
from shelfline.functions.sql import with_columns, literal, literals, aliased_columns
from shelfline.operators.joins import Lookup, null_safe_join
from shelfline.operators.ranks import quantiles_from_ranks, value_ranks
from shelfline.plans.cleaning.repairs import VISIBILITY_REPAIR, Cleaner


def weight_report(df: DataFrame, medians: Lookup) -> DataFrame:
    """Report the known weight count, median weight, and filled and unfilled row counts per category."""
    counts = df.groupBy("item_type").agg(
        *aliased_columns(
            known_rows=f"count({finite_or_null('item_weight')})",
            missing_rows=f"count_if({finite_or_null('item_weight')} IS NULL)",
        )
    )
    return medians.add_to(counts).select(
        "item_type",
        "known_rows",
        "median_weight",
        *aliased_columns(
            filled_rows="IF(median_weight IS NULL, 0, missing_rows)",
            unfilled_rows="IF(median_weight IS NULL, missing_rows, 0)",
        ),
    )


def weight_fill_accuracy(df: DataFrame, medians: Lookup) -> DataFrame:
    """Report, per category, the mean absolute error of imputed weights against the median weight that other rows
    report for the same item. Rows whose item has no known weight anywhere cannot be checked.
    """
    item_key = ["item_identifier"]
    weights = df.select(
        *item_key, "item_type", *aliased_columns(weight=finite_or_null("item_weight"))
    )
    ranks = value_ranks(
        weights.where("item_identifier IS NOT NULL"), item_key, "weight"
    )
    missing_counts = (
        weights.where("weight IS NULL").groupBy(*item_key, "item_type").count()
    )
    imputed = medians.add_to(missing_counts).where("median_weight IS NOT NULL")
    comparison = null_safe_join(
        imputed,
        quantiles_from_ranks(ranks, item_key, "weight", {"own_weight": 0.5}),
        item_key,
        "left",
    )
    checked_rows_expr = "sum(IF(own_weight IS NULL, 0, count))"
    return comparison.groupBy("item_type", "median_weight").agg(
        *aliased_columns(
            filled_rows="sum(count)",
            checked_rows=checked_rows_expr,
            mean_error_kg=ratio(
                "sum(count * abs(median_weight - own_weight))", checked_rows_expr
            ),
        )
    )


def size_report(df: DataFrame, modes: Lookup) -> DataFrame:
    """Report, per outlet type, the imputed size and how many rows have a known size, match it or are filled with it."""
    counts = df.groupBy("outlet_type", "outlet_size").count()
    comparison = with_columns(
        modes.add_to(counts),
        known_size=non_blank_or_null("outlet_size"),
        fill_size=f"coalesce(commonest_size, {literal(UNKNOWN_SIZE)})",
    )
    return (
        comparison.groupBy("outlet_type", "fill_size")
        .agg(
            *aliased_columns(
                known_rows="sum(IF(known_size IS NULL, 0, count))",
                mode_rows="sum(IF(known_size = fill_size, count, 0))",
                filled_rows="sum(IF(known_size IS NULL, count, 0))",
            )
        )
        .select("outlet_type", "known_rows", "fill_size", "mode_rows", "filled_rows")
    )


def visibility_report(df: DataFrame, means: Lookup) -> DataFrame:
    """Report, per category, the fill value for zero visibility and the mean before and after imputation."""
    totals = df.groupBy("item_type").agg(
        *aliased_columns(
            positive_rows=f"count({positive_or_null('item_visibility')})",
            zero_rows="count_if(item_visibility = 0)",
            known_rows=f"count({finite_or_null('item_visibility')})",
            known_sum=f"sum({finite_or_null('item_visibility')})",
        )
    )
    return means.add_to(totals).select(
        "item_type",
        "positive_rows",
        *aliased_columns(
            fill_value="mean_visibility",
            zero_rows="zero_rows",
            mean_before=ratio("known_sum", "known_rows"),
            mean_after=ratio(
                "known_sum + coalesce(zero_rows * mean_visibility, 0)",
                "known_rows - IF(mean_visibility IS NULL, zero_rows, 0)",
            ),
        ),
    )


def fat_label_counts(df: DataFrame) -> DataFrame:
    """Count each spelling of the fat label, most frequent first, with its normalised value and validity."""
    counts = (
        df.where("item_fat_content IS NOT NULL").groupBy("item_fat_content").count()
    )
    return counts.select(
        *aliased_columns(
            raw_label="item_fat_content",
            row_count="count",
            clean_label=normalise_fat_label("item_fat_content"),
            is_valid=f"{normalise_fat_label('item_fat_content')} IN ({literals(FAT_LABELS)})",
        )
    ).orderBy("row_count", "raw_label", ascending=[False, True])


def repairs_by_outlet(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Report, per outlet, how many rows each repair affects and the share of potential based on imputed visibility."""
    flagged = cleaner.with_fills(raw).select(
        "outlet_identifier",
        *aliased_columns(
            fat_fixed=f"{normalise_fat_label('item_fat_content')} <> item_fat_content",
            weight_filled=f"{finite_or_null('item_weight')} IS NULL AND median_weight IS NOT NULL",
            size_filled=f"{non_blank_or_null('outlet_size')} IS NULL",
            visibility_filled="item_visibility = 0 AND mean_visibility IS NOT NULL",
            price=positive_or_null("item_mrp"),
            visibility=VISIBILITY_REPAIR.rule,
        ),
    )
    potential = "IF(visibility > 0, price * visibility, NULL)"
    imputed_potential = f"sum({potential}) FILTER (WHERE visibility_filled)"
    return flagged.groupBy("outlet_identifier").agg(
        *aliased_columns(
            row_count="count(*)",
            fat_fixed="count_if(fat_fixed)",
            weight_filled="count_if(weight_filled)",
            size_filled="count_if(size_filled)",
            visibility_filled="count_if(visibility_filled)",
            imputed_potential_share=ratio(
                f"coalesce({imputed_potential}, 0)", f"sum({potential})"
            ),
        )
    )
