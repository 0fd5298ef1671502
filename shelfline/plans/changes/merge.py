"""Merge changes incrementally into the stored raw and fact tables, avoiding a full reload.

A merge publishes the target, ledger and quarantine tables as one version, and touches only buckets containing
a changed listing. The result is the same regardless of how changes are batched, ordered or duplicated.
"""

from pyspark.sql import DataFrame

from shelfline.catalogue import (
    CATALOGUE_COLUMNS,
    HAS_IDENTIFIERS,
    IS_DELETE,
    LISTING_KEY,
)
from shelfline.functions.sql import with_columns
from shelfline.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    broadcast_materialised_if_small,
    split_by_bloom_filter,
)
from shelfline.plans.changes.ledger import (
    append_new_changes,
    latest_changes,
    record_newer,
)
from shelfline.plans.cleaning.repairs import Cleaner
from shelfline.plans.loading.ingest import RAW_TABLE
from shelfline.plans.marts import models
from shelfline.plans.marts.descriptions import with_column_comments
from shelfline.plans.marts.names import updating_marts
from shelfline.session import run_parallel_or_raise
from shelfline.sources.buckets import Buckets
from shelfline.sources.scratch import materialize_and_measure, scratch_scope
from shelfline.sources.store import Draft, Store

LEDGER_TABLE = "applied_changes"
QUARANTINE_TABLE = "quarantined_changes"
# Change columns that neither affect the fact row nor serve as lookup keys for fill values.
_NON_FACT_COLUMNS = (
    "sent_at",
    "item_fat_content",
    "outlet_establishment_year",
    "outlet_size",
    "outlet_location_type",
)


def merge_into_raw(
    changes: DataFrame, store: Store, initial: DataFrame | None = None
) -> DataFrame:
    """Replace or delete all of each listing's raw rows according to its latest change, and return the merged table.

    If the store has no raw table yet, it is initialised from `initial`.
    """
    with scratch_scope(), store.update() as draft:
        latest = latest_changes(changes.where(HAS_IDENTIFIERS))
        applied = _record_and_quarantine_changes(
            draft, latest, refused=changes.where(f"NOT ({HAS_IDENTIFIERS})")
        )
        upserts = applied.where(f"NOT {IS_DELETE}").select(
            *CATALOGUE_COLUMNS, "change_id"
        )
        changed_keys = broadcast_materialised_if_small(applied.select(*LISTING_KEY))
        draft.replace_matching(
            RAW_TABLE,
            changed_keys,
            upserts,
            Buckets.by(store.spark, LISTING_KEY),
            initial,
        )
    return draft.read(RAW_TABLE)


def merge_into_facts(changes: DataFrame, store: Store) -> DataFrame:
    """Upsert or delete each listing's fact row according to its latest change, and return the merged fact table.

    Changes are cleaned with the fill values stored with the marts. Dimensions are read-only: a change that
    references an unknown item or outlet is quarantined until the next full build. The batch is first deduplicated to
    one change per listing, and is only read again to write the quarantine table.
    """
    with scratch_scope(), updating_marts(store) as draft:
        cleaner = Cleaner.read(draft)
        latest, metrics = materialize_and_measure(
            latest_changes(changes.drop(*_NON_FACT_COLUMNS)), row_count="count(*)"
        )
        item_ids = latest.selectExpr("item_identifier AS item_id")
        products, _ = split_by_bloom_filter(
            draft.read("dim_product"), item_ids, metrics["row_count"]
        )
        outlets = broadcast_materialised_if_small(
            draft.read("dim_outlet").select("outlet_id", *models.OUTLET_LOOKUP_COLUMNS)
        )
        unmatched_keys = broadcast_if_small(
            _find_unmatched_listings(latest, products, outlets)
        )
        valid_changes = null_safe_join(latest, unmatched_keys, LISTING_KEY, "left_anti")
        applied = _record_and_quarantine_changes(
            draft,
            valid_changes,
            refused=null_safe_join(changes, unmatched_keys, LISTING_KEY, "left_semi"),
        )

        staged = models.stg_sales(
            cleaner.clean(applied.where(f"NOT {IS_DELETE}")), keep=["change_id"]
        )
        facts = models.with_dimension_keys(
            models.with_potential(staged), products, outlets, keep=["change_id"]
        )
        changed_keys = broadcast_materialised_if_small(
            applied.select(*LISTING_KEY).toDF(*models.FACT_GRAIN)
        )
        buckets = Buckets.by(store.spark, models.FACT_GRAIN).as_grid()
        draft.replace_matching(
            "fact_sales", changed_keys, with_column_comments(facts), buckets
        )
    return draft.read("fact_sales")


def _find_unmatched_listings(
    latest: DataFrame, products: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Return the keys of listings whose item or outlet has no dimension match. Expects one change per listing."""
    listings = latest.select(*LISTING_KEY).toDF(*models.FACT_GRAIN)
    listings = null_safe_join(
        listings, products.select("item_id", "product_key"), ["item_id"], "left"
    )
    listings = null_safe_join(
        listings, outlets.select("outlet_id", "outlet_key"), ["outlet_id"], "left"
    )
    return (
        listings.where("product_key IS NULL OR outlet_key IS NULL")
        .select(*models.FACT_GRAIN)
        .toDF(*LISTING_KEY)
    )


def _record_and_quarantine_changes(
    draft: Draft, latest: DataFrame, refused: DataFrame
) -> DataFrame:
    """Quarantine the `refused` changes, and record and return those in `latest` that are newer than the ledger's.

    The quarantine table stores full rows. Columns dropped from `latest` are added back to the result as nulls.
    """
    applied = run_parallel_or_raise(
        draft.store.spark,
        {
            "applied": lambda: record_newer(draft, LEDGER_TABLE, latest),
            "refused": lambda: append_new_changes(draft, QUARANTINE_TABLE, refused),
        },
    )["applied"]
    missing_cols = {
        column: f"cast(NULL AS {dtype})"
        for column, dtype in refused.dtypes
        if column not in latest.columns
    }
    return with_columns(applied, **missing_cols)
