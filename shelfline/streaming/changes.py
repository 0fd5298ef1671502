"""The four streaming jobs that consume change events. Their results are independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline.catalogue import (
    CATALOGUE_SCHEMA,
    CATALOGUE_COLUMNS,
    FAT_LABEL_FIXES,
    FAT_LABELS,
    HAS_IDENTIFIERS,
    IS_DELETE,
    LISTING_KEY,
    LISTING_CHANGES_SCHEMA,
)
from shelfline.functions import retail
from shelfline.functions.missing import non_blank_or_null, finite_or_null
from shelfline.functions.sql import literals, aliased_columns
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.rows import union_all
from shelfline.plans.changes import history
from shelfline.plans.changes.ledger import (
    CHANGE_ORDER,
    append_new_changes,
    latest_changes,
    record_newer,
)
from shelfline.plans.cleaning.repairs import Cleaner
from shelfline.session import run_parallel_or_raise
from shelfline.sources.buckets import Buckets
from shelfline.sources.scratch import materialize
from shelfline.sources.store import Draft, Store
from shelfline.streaming.runner import Pace, start_updates

CLEAN_CHANGES_TABLE = "clean_changes"
TIER_TOTALS_TABLE = "tier_totals"
DAILY_QUALITY_TABLE = "daily_quality"
CROSSINGS_TABLE = "tier_crossings"
LATE_CHANGES_TABLE = "late_changes"

# Fallback schemas for the result tables, which do not exist until the first file arrives.
_RESULT_SCHEMAS = {
    CLEAN_CHANGES_TABLE: StructType(
        [
            LISTING_CHANGES_SCHEMA["change_id"],
            LISTING_CHANGES_SCHEMA["changed_at"],
            *CATALOGUE_SCHEMA,
        ]
    ),
    TIER_TOTALS_TABLE: "outlet_tier string, price_tier string, listing_count bigint, total_potential decimal(38, 4)",
    DAILY_QUALITY_TABLE: (
        "change_day date, change_count bigint, redeliveries bigint, late_count bigint, delete_count bigint, "
        "missing_weight bigint, missing_size bigint, zero_visibility bigint, bad_fat_label bigint"
    ),
    CROSSINGS_TABLE: (
        "change_id bigint, item_identifier string, outlet_identifier string, changed_at timestamp, "
        "old_price double, new_price double, old_tier string, new_tier string"
    ),
}

# State tables persisted across micro-batches.
_STATES_TABLE = "listing_states"
_SEEN_CHANGES_TABLE = "seen_changes"
_EVENTS_TABLE = "price_events"

LATE_THRESHOLD_SECONDS = 3600
MAX_ALERT_DELAY_SECONDS = 24 * 3600

_DELAY_SECONDS = retail.seconds_between("changed_at", "sent_at")
_KNOWN_FAT_LABELS = literals([*FAT_LABELS, *FAT_LABEL_FIXES])
_QUALITY_FLAGS = {
    "late_count": f"{_DELAY_SECONDS} > {LATE_THRESHOLD_SECONDS}",
    "delete_count": IS_DELETE,
    "missing_weight": f"NOT {IS_DELETE} AND {finite_or_null('item_weight')} IS NULL",
    "missing_size": f"NOT {IS_DELETE} AND {non_blank_or_null('outlet_size')} IS NULL",
    "zero_visibility": f"NOT {IS_DELETE} AND item_visibility = 0",
    "bad_fat_label": f"NOT {IS_DELETE} AND coalesce(item_fat_content NOT IN ({_KNOWN_FAT_LABELS}), true)",
}


def start_cleaning(
    changes: DataFrame, cleaner: Cleaner, store: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that cleans upserts using the existing catalogue's statistics and appends each exactly once."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        append_new_changes(draft, CLEAN_CHANGES_TABLE, cleaner.clean(batch_df))

    upserts = changes.where(f"NOT {IS_DELETE}").select(
        "change_id", "changed_at", *CATALOGUE_COLUMNS
    )
    return start_updates(upserts, store, process_batch, pace)


def start_tier_totals(
    changes: DataFrame, store: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that maintains active listing counts and revenue potential by outlet tier and price tier."""
    rounded = changes.where(HAS_IDENTIFIERS).select(
        *LISTING_KEY,
        *CHANGE_ORDER,
        *aliased_columns(
            is_live=f"NOT {IS_DELETE}",
            outlet_tier="outlet_location_type",
            price=retail.round_price("item_mrp"),
            shelf=retail.round_shelf_fraction("item_visibility"),
        ),
    )
    states = rounded.select(
        *LISTING_KEY,
        *CHANGE_ORDER,
        "is_live",
        "outlet_tier",
        *aliased_columns(
            price_tier=retail.price_tier("price"),
            potential=f"coalesce({retail.revenue_potential('price', 'shelf')}, 0)",
        ),
    )
    return start_updates(states, store, _update_tier_totals, pace)


def start_quality_monitor(
    changes: DataFrame, store: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that counts late, duplicate and invalid changes by event date rather than arrival date."""
    flagged = changes.select(
        "change_id",
        *aliased_columns(change_day=retail.utc_day("changed_at"), **_QUALITY_FLAGS),
    )
    return start_updates(flagged, store, _update_daily_quality, pace)


def start_crossing_alerts(
    changes: DataFrame, store: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that records the changes that moved a listing into a different price tier."""
    return start_updates(changes, store, _update_crossings, pace)


def read_result_table(store: Store, table_name: str) -> DataFrame:
    """Read the latest version of one of the four result tables. Safe to call while its job is running."""
    return store.read(table_name, if_absent=_RESULT_SCHEMAS[table_name])


def _update_tier_totals(states: DataFrame, draft: Draft) -> None:
    """Update the totals incrementally by adding each listing's new state and subtracting its previous state."""
    state_columns = ("is_live", "outlet_tier", "price_tier", "potential")
    applied = record_newer(
        draft, _STATES_TABLE, latest_changes(states), remember=state_columns
    )
    deltas = [
        df.where("is_live").selectExpr(
            "outlet_tier",
            "price_tier",
            f"{sign}L AS listing_count",
            f"{sign} * potential AS total_potential",
        )
        for df, sign in ((applied, 1), (applied.select("superseded.*"), -1))
    ]
    existing = [draft.read(TIER_TOTALS_TABLE)] if TIER_TOTALS_TABLE in draft else []
    totals = (
        union_all([*existing, *deltas])
        .groupBy("outlet_tier", "price_tier")
        .agg(
            *aliased_columns(
                listing_count="sum(listing_count)",
                total_potential="cast(sum(total_potential) AS decimal(38, 4))",
            )
        )
    )
    draft.replace(TIER_TOTALS_TABLE, totals.where("listing_count > 0"))


def _update_daily_quality(flagged: DataFrame, draft: Draft) -> None:
    """Add a batch to the daily quality counts. Redeliveries are the batch's rows minus its previously unseen changes."""
    new_changes = append_new_changes(draft, _SEEN_CHANGES_TABLE, flagged)
    deltas = [
        flagged.selectExpr("change_day", "1L AS redeliveries"),
        new_changes.selectExpr(
            "change_day",
            "1L AS change_count",
            "-1L AS redeliveries",
            *(f"bigint({flag}) AS {flag}" for flag in _QUALITY_FLAGS),
        ),
    ]
    existing = [draft.read(DAILY_QUALITY_TABLE)] if DAILY_QUALITY_TABLE in draft else []
    agg_exprs = {
        metric: f"coalesce(sum({metric}), 0)"
        for metric in ("change_count", "redeliveries", *_QUALITY_FLAGS)
    }
    draft.replace(
        DAILY_QUALITY_TABLE,
        union_all([*existing, *deltas])
        .groupBy("change_day")
        .agg(*aliased_columns(**agg_exprs)),
    )


def _update_crossings(changes: DataFrame, draft: Draft) -> None:
    """Recompute alerts for the listings affected by the batch, reading only their buckets.

    An out-of-order change can fall between two previously consecutive events, so an existing alert
    may be updated or retracted.
    """
    is_too_late = f"{_DELAY_SECONDS} > {MAX_ALERT_DELAY_SECONDS}"
    events = history.price_events(changes.where(f"NOT {is_too_late}"))
    affected_keys = broadcast_if_small(events.select(*LISTING_KEY).distinct())
    if _EVENTS_TABLE in draft:
        events = events.unionByName(draft.read_matching(_EVENTS_TABLE, affected_keys))
    events, buckets = materialize(events.distinct()), Buckets.by(
        draft.store.spark, LISTING_KEY
    )
    run_parallel_or_raise(
        draft.store.spark,
        {
            "events": lambda: draft.replace_matching(
                _EVENTS_TABLE, affected_keys, events, buckets
            ),
            "alerts": lambda: draft.replace_matching(
                CROSSINGS_TABLE, affected_keys, history.tier_crossings(events), buckets
            ),
            "late": lambda: append_new_changes(
                draft, LATE_CHANGES_TABLE, changes.where(is_too_late)
            ),
        },
    )
