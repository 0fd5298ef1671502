"""Diff and apply partial deliveries, which cover only a subset of outlets."""

from pyspark.sql import DataFrame

from shelfline.catalogue import HAS_IDENTIFIERS, LISTING_KEY
from shelfline.functions.missing import finite_or_null
from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.operators.joins import (
    broadcast_if_small,
    broadcast_materialised_if_small,
)
from shelfline.operators.rows import union_all
from shelfline.plans.loading.ingest import (
    RAW_COLUMNS,
    RAW_TABLE,
    REJECTED_COLUMNS,
    REJECTED_TABLE,
)
from shelfline.session import run_parallel_or_raise
from shelfline.sources.buckets import Buckets
from shelfline.sources.delivery import IS_ACCEPTED, parse_lines
from shelfline.sources.scratch import materialize, run_with_scratch_cleanup
from shelfline.sources.store import Store


def diff_delivery(raw_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the listings that a delivery adds, removes or changes in the outlets it covers."""
    delivered_df = parse_lines(lines).where(f"{IS_ACCEPTED} AND {HAS_IDENTIFIERS}")
    new_df = materialize(
        delivered_df.select(*LISTING_KEY, "item_mrp", "item_visibility")
    )
    delivered_outlets = broadcast_if_small(
        new_df.select("outlet_identifier").distinct()
    )
    old_df = raw_df.where(HAS_IDENTIFIERS).join(
        delivered_outlets, "outlet_identifier", "left_semi"
    )

    # Union both sides and aggregate once to avoid two aggregations and a full outer join.
    combined_df = union_all(
        [
            df.select(
                *LISTING_KEY,
                *aliased_columns(
                    is_new=is_new,
                    price=finite_or_null("item_mrp"),
                    visibility=finite_or_null("item_visibility"),
                ),
            )
            for df, is_new in ((old_df, "false"), (new_df, "true"))
        ]
    )
    diff_df = combined_df.groupBy(*LISTING_KEY).agg(
        *aliased_columns(
            diff_kind="CASE WHEN every(is_new) THEN 'added' WHEN any(is_new) THEN 'changed' ELSE 'removed' END",
            old_price="min(price) FILTER (WHERE NOT is_new)",
            new_price="min(price) FILTER (WHERE is_new)",
            old_visibility="min(visibility) FILTER (WHERE NOT is_new)",
            new_visibility="min(visibility) FILTER (WHERE is_new)",
        )
    )
    is_unchanged = "diff_kind = 'changed' AND old_price <=> new_price AND old_visibility <=> new_visibility"
    return diff_df.where(f"NOT ({is_unchanged})")


def replace_outlets(
    lines: DataFrame, store: Store, initial: DataFrame | None = None
) -> DataFrame:
    """Overwrite the stored rows of every outlet in the delivery and return a per-outlet report.

    Only those outlets' buckets are rewritten. Lines that are invalid or have no outlet identifier are quarantined.
    If the store has no raw table yet, it is seeded from `initial`.
    """
    return run_with_scratch_cleanup(lambda: _replace_outlets(lines, store, initial))


def _replace_outlets(
    lines: DataFrame, store: Store, initial: DataFrame | None
) -> DataFrame:
    reason_expr = (
        "coalesce(reject_reason, IF(outlet_identifier IS NULL, 'no outlet', NULL))"
    )
    parsed_df = materialize(
        with_columns(
            parse_lines(lines),
            reject_reason=reason_expr,
            line_text=f"IF({reason_expr} IS NULL, NULL, line_text)",
        )
    )
    valid_df = parsed_df.where(IS_ACCEPTED).select(*RAW_COLUMNS)
    rejected_df = parsed_df.where(f"NOT {IS_ACCEPTED}").select(*REJECTED_COLUMNS)
    delivered_outlets = materialize(valid_df.select("outlet_identifier").distinct())
    outlet_keys = broadcast_materialised_if_small(delivered_outlets)
    buckets = Buckets.by(store.spark, LISTING_KEY)
    with store.update() as draft:
        before_df = (
            draft.read(RAW_TABLE) if RAW_TABLE in draft or initial is None else initial
        )
        run_parallel_or_raise(
            store.spark,
            {
                "rows": lambda: draft.replace_matching(
                    RAW_TABLE, outlet_keys, valid_df, buckets, initial
                ),
                "rejects": lambda: draft.replace(REJECTED_TABLE, rejected_df),
            },
        )
    return _build_outlet_report(before_df, draft.read(RAW_TABLE), delivered_outlets)


def _build_outlet_report(
    before_df: DataFrame, after_df: DataFrame, delivered_outlets: DataFrame
) -> DataFrame:
    outlet_counts = union_all(
        [
            before_df.groupBy("outlet_identifier").agg(
                *aliased_columns(old_rows="count(*)")
            ),
            after_df.groupBy("outlet_identifier").agg(
                *aliased_columns(
                    final_rows="count(*)", final_items="count(DISTINCT item_identifier)"
                )
            ),
            with_columns(delivered_outlets, covered="true"),
        ]
    )
    return outlet_counts.groupBy("outlet_identifier").agg(
        *aliased_columns(
            old_rows="coalesce(max(old_rows), 0)",
            final_rows="max(final_rows)",
            final_items="max(final_items)",
            outcome="CASE WHEN count(covered) = 0 THEN 'kept' WHEN count(old_rows) = 0 THEN 'added' ELSE 'replaced' END",
        )
    )
