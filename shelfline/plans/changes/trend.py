"""Daily trend of the chain's total potential as changes are applied."""

from pyspark.sql import DataFrame

from shelfline.catalogue import HAS_IDENTIFIERS, IS_DELETE
from shelfline.functions.retail import utc_day
from shelfline.functions.sql import with_columns, aliased_columns, partition_by
from shelfline.operators.ordered import OrderedGroups
from shelfline.operators.rows import latest_per_group, union_all
from shelfline.plans.changes.ledger import CHANGE_ORDER
from shelfline.plans.cleaning.repairs import VISIBILITY_REPAIR, Cleaner
from shelfline.plans.marts import models
from shelfline.plans.marts.models import FACT_GRAIN, POTENTIAL


def potential_by_day(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """For each UTC day with a change, return the changed listing count and the end-of-day live count and potential.

    Daily totals are the catalogue baseline plus a running sum of deltas, so the catalogue is read once
    rather than once per day. Changes are cleaned with the catalogue's statistics and may add items and outlets.
    """
    cleaner = Cleaner.learn(raw, (VISIBILITY_REPAIR,))
    facts = models.listings(
        models.stg_sales(cleaner.clean(raw)), models.POTENTIAL_FACTORS
    )
    baseline = facts.select(
        *FACT_GRAIN, *aliased_columns(standing=_listing_contribution(is_live="true"))
    )
    daily_states = _end_of_day_states(cleaner.clean(changes.where(HAS_IDENTIFIERS)))

    # Each listing has at most one state per day, however often it changes, which bounds the window partition size.
    previous_state = f"lag(state) OVER ({partition_by(FACT_GRAIN)} ORDER BY change_day)"
    transitions = with_columns(
        daily_states.join(baseline, list(FACT_GRAIN), "left"),
        before=f"coalesce({previous_state}, standing)",
    )
    daily_deltas = transitions.groupBy("change_day").agg(
        *aliased_columns(
            changed_listings="count(*)",
            listings="sum(state.listings - coalesce(before.listings, 0))",
            potential="sum(state.potential - coalesce(before.potential, 0))",
        )
    )
    # The baseline row gets a null change_day, so it sorts first.
    baseline_totals = baseline.agg(
        *aliased_columns(
            listings="count(*)", potential="coalesce(sum(standing.potential), 0)"
        )
    )
    running_totals = OrderedGroups.of(
        union_all([daily_deltas, baseline_totals]), [], ["change_day"]
    ).with_totals(listings="listings", potential="potential")
    return running_totals.rows.where("change_day IS NOT NULL").select(
        "change_day",
        "changed_listings",
        *aliased_columns(
            live_listings="running_listings",
            potential_change="cast(potential AS decimal(38, 4))",
            total_potential="cast(running_potential AS decimal(38, 4))",
        ),
    )


def _end_of_day_states(cleaned_changes: DataFrame) -> DataFrame:
    """Return each listing's latest `state` for every day on which it changed."""
    staged = models.with_potential(
        models.stg_sales(cleaned_changes, keep=[*CHANGE_ORDER, "change_type"])
    )
    states = staged.select(
        *FACT_GRAIN,
        *CHANGE_ORDER,
        *aliased_columns(
            change_day=utc_day("changed_at"),
            state=_listing_contribution(is_live=f"NOT {IS_DELETE}"),
        ),
    )
    return latest_per_group(states, [*FACT_GRAIN, "change_day"], CHANGE_ORDER)


def _listing_contribution(is_live: str) -> str:
    """Build a SQL struct with a listing's contribution to the chain's listing count and total potential."""
    return f"struct(int({is_live}) AS listings, IF({is_live}, coalesce({POTENTIAL}, 0), 0) AS potential)"
