"""Price history and price tier transitions derived from listing changes."""

from pyspark.sql import DataFrame

from shelfline.catalogue import HAS_IDENTIFIERS, IS_DELETE, LISTING_KEY
from shelfline.functions.missing import finite_or_null
from shelfline.functions.retail import price_tier_from_mrp, round_price
from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.operators.ordered import OrderedGroups
from shelfline.plans.changes.ledger import CHANGE_ORDER


def price_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per listing and continuous period at the same price.

    Upserts without a valid price are ignored. Timestamp ties are resolved by the highest change_id.
    """
    # From here on, a null price represents a delete.
    price_changes = with_columns(
        changes.where(HAS_IDENTIFIERS),
        price=f"IF({IS_DELETE}, NULL, {round_price('item_mrp')})",
    )
    deduplicated = (
        price_changes.where(f"{IS_DELETE} OR price IS NOT NULL")
        .groupBy(*LISTING_KEY, "changed_at")
        .agg(*aliased_columns(price="max_by(price, change_id)"))
    )
    ordered = OrderedGroups.of(deduplicated, LISTING_KEY, ["changed_at"])
    transitions = ordered.with_previous("before", ["price"]).where(
        "NOT price <=> before.price"
    )
    return (
        transitions.with_next("after", ["changed_at"])
        .rows.where("price IS NOT NULL")
        .select(
            *LISTING_KEY,
            "price",
            *aliased_columns(
                valid_from="changed_at",
                valid_to="after.changed_at",
                is_current="after IS NULL",
            ),
        )
    )


def price_events(changes: DataFrame) -> DataFrame:
    """Select the deletes and the changes with a finite price, as input to `tier_crossings`. Deletes get a null price."""
    events = changes.where(
        f"{HAS_IDENTIFIERS} AND ({IS_DELETE} OR {finite_or_null('item_mrp')} IS NOT NULL)"
    )
    return events.selectExpr(
        *LISTING_KEY, *CHANGE_ORDER, f"IF({IS_DELETE}, NULL, item_mrp) AS price"
    )


def tier_crossings(events: DataFrame) -> DataFrame:
    """Return the events whose price tier differs from the listing's previous event. `events` must be deduplicated."""
    tiered = with_columns(events, tier=price_tier_from_mrp("price"))
    ordered = OrderedGroups.of(tiered, LISTING_KEY, CHANGE_ORDER).with_previous(
        "before", ["price", "tier"]
    )
    return ordered.rows.where("tier <> before.tier").select(
        "change_id",
        *LISTING_KEY,
        "changed_at",
        *aliased_columns(
            old_price="before.price",
            new_price="price",
            old_tier="before.tier",
            new_tier="tier",
        ),
    )
