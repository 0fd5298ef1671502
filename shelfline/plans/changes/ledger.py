"""Track processed changes so that applying them is idempotent and independent of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfline.catalogue import LISTING_KEY
from shelfline.functions.sql import aliased_columns
from shelfline.operators.joins import (
    broadcast_materialised_if_small,
    anti_join_existing,
)
from shelfline.operators.rows import latest_per_group
from shelfline.sources.buckets import Buckets
from shelfline.sources.scratch import materialize, materialize_and_measure
from shelfline.sources.store import Draft

CHANGE_ORDER = ("changed_at", "change_id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each listing, which supersedes its other changes in the batch."""
    return latest_per_group(changes, LISTING_KEY, CHANGE_ORDER)


def record_newer(
    draft: Draft, ledger: str, latest: DataFrame, remember: Sequence[str] = ()
) -> DataFrame:
    """Upsert a batch's `latest_changes` into the ledger, skipping any that are not newer than the existing entry.

    Returns the upserted changes, with a `superseded` struct holding the `remember` columns of the previous entry,
    if any. The ledger has one row per listing, and only buckets containing a changed listing are touched.
    Deletes are kept as tombstones, so an older change cannot restore a deleted listing.
    """
    entry_cols = [*CHANGE_ORDER, *remember]
    existing = latest.limit(0)
    if ledger in draft:
        latest = materialize(latest)
        existing = draft.read_matching(
            ledger, broadcast_materialised_if_small(latest.select(*LISTING_KEY))
        )
    current_entries = existing.select(
        *LISTING_KEY, *aliased_columns(superseded=f"struct({', '.join(entry_cols)})")
    )
    newer_changes = materialize(
        latest.join(current_entries, list(LISTING_KEY), "left").where(
            "superseded IS NULL OR changed_at > superseded.changed_at "
            "OR changed_at = superseded.changed_at AND change_id > superseded.change_id"
        )
    )
    buckets = Buckets.by(draft.store.spark, LISTING_KEY)
    draft.replace_matching(
        ledger,
        newer_changes.select(*LISTING_KEY),
        newer_changes.select(*LISTING_KEY, *entry_cols),
        buckets,
    )
    return newer_changes


def append_new_changes(draft: Draft, table_name: str, changes: DataFrame) -> DataFrame:
    """Deduplicate the changes, then append and return those whose change_id is not yet in the table.

    IDs are assigned in send order, so the lookup can skip files outside the incoming batch's ID range.
    """
    incoming = changes.distinct()
    if table_name in draft:
        incoming, id_range = materialize_and_measure(
            incoming,
            low="coalesce(min(change_id), 0)",
            high="coalesce(max(change_id), 0)",
        )
        existing_in_range = draft.read(table_name).where(
            f"change_id BETWEEN {id_range['low']} AND {id_range['high']}"
        )
        incoming = anti_join_existing(incoming, existing_in_range, ["change_id"])
    return draft.append(table_name, incoming)
