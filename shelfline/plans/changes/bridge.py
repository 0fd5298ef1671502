"""Bridge analysis of how listing changes affected each outlet's potential."""

from pyspark.sql import DataFrame

from shelfline.catalogue import HAS_IDENTIFIERS, IS_DELETE
from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.operators.rows import latest_per_group
from shelfline.plans.changes.ledger import CHANGE_ORDER
from shelfline.plans.cleaning.repairs import VISIBILITY_REPAIR, Cleaner
from shelfline.plans.marts import models
from shelfline.plans.marts.models import FACT_GRAIN, POTENTIAL

_STATE = (
    f"struct(item_mrp AS price, item_shelf_fraction AS shelf, {POTENTIAL} AS potential)"
)


def potential_bridge(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile each outlet's catalogue potential exactly with its potential after each listing's latest change.

    The components are added and removed listings, price changes at the old shelf share, shelf share changes, and values
    changing to or from null. Changes are cleaned with the catalogue's statistics and may add items and outlets.
    """
    cleaner = Cleaner.learn(raw, (VISIBILITY_REPAIR,))
    facts = models.listings(
        models.stg_sales(cleaner.clean(raw)), models.POTENTIAL_FACTORS
    )
    staged = models.stg_sales(
        cleaner.clean(changes.where(HAS_IDENTIFIERS)),
        keep=[*CHANGE_ORDER, "change_type"],
    )
    new_states = models.with_potential(staged).select(
        *FACT_GRAIN,
        *CHANGE_ORDER,
        *aliased_columns(changed_to=f"IF({IS_DELETE}, NULL, {_STATE})"),
    )
    joined = facts.select(*FACT_GRAIN, *aliased_columns(old=_STATE)).join(
        latest_per_group(new_states, FACT_GRAIN, CHANGE_ORDER), list(FACT_GRAIN), "full"
    )
    listings = with_columns(joined, new="IF(change_id IS NULL, old, changed_to)").where(
        "old IS NOT NULL OR new IS NOT NULL"
    )

    potential_delta = "new.potential - old.potential"
    price_effect = (
        f"IF({potential_delta} IS NULL, NULL, (new.price - old.price) * old.shelf)"
    )
    has_null_potential = (
        f"old IS NOT NULL AND new IS NOT NULL AND {potential_delta} IS NULL"
    )
    return listings.groupBy("outlet_id").agg(
        *aliased_columns(
            old_potential=_decimal_sum("old.potential"),
            added_potential=_decimal_sum("IF(old IS NULL, new.potential, NULL)"),
            removed_potential=_decimal_sum("IF(new IS NULL, old.potential, NULL)"),
            price_effect=_decimal_sum(price_effect, scale=6),
            shelf_effect=_decimal_sum(f"{potential_delta} - {price_effect}", scale=6),
            missing_effect=_decimal_sum(
                f"IF({has_null_potential}, coalesce(new.potential, -old.potential), NULL)"
            ),
            new_potential=_decimal_sum("new.potential"),
        )
    )


def _decimal_sum(expr: str, scale: int = 4) -> str:
    return f"cast(coalesce(sum({expr}), 0) AS decimal(38, {scale}))"
