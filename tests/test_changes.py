from datetime import timedelta
from decimal import Decimal

import pytest

from shelfline.catalogue import CATALOGUE_COLUMNS
from shelfline.plans.changes import history, merge, queries, trend
from shelfline.plans.loading.ingest import RAW_TABLE
from shelfline.plans.marts import queries as marts
from shelfline.plans.marts.build import build_from_raw
from shelfline.sql_statements import statement
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    START_TIME,
    assert_same_rows,
    make_change,
    make_input_df,
    listing,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=12)


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("data"), **tables)


def create_overlapping_batches(spark, tables):
    """Split the change events into out-of-order batches, with some events delivered twice."""
    changes = tables["listing_changes"]
    return [
        make_input_df(spark, batch, "listing_changes")
        for batch in (changes[:120], changes[200:], changes[80:220])
    ]


def test_incremental_merge_matches_full_merge(spark, store, tables, folder):
    for batch in create_overlapping_batches(spark, tables):
        merged = merge.merge_into_raw(
            batch, store, initial=make_input_df(spark, tables["raw_sales"])
        )
    expected = run_sql(statement("merge_listing_changes"), folder)
    assert_same_rows(merged.select(*CATALOGUE_COLUMNS, "change_id"), expected)
    assert_same_rows(
        store.read(merge.QUARANTINE_TABLE),
        run_sql(
            "SELECT DISTINCT * FROM listing_changes WHERE item_identifier IS NULL OR outlet_identifier IS NULL",
            folder,
        ),
    )


def test_late_arriving_change_does_not_restore_deleted_listing(spark, store):
    store.publish(RAW_TABLE, make_input_df(spark, [listing(), listing()]))
    for event in (
        make_change(1, minute=5, change_type="delete"),
        make_change(2, minute=4),
    ):
        assert (
            merge.merge_into_raw(
                make_input_df(spark, [event], "listing_changes"), store
            ).count()
            == 0
        )


def test_changes_are_reapplied_after_fact_table_rebuild(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        raw_sales=[listing()],
        listing_changes=[make_change(1, 0, item_mrp=7.0)],
    )
    queries.incremental_fact_merge(spark, folder, str(tmp_path))
    marts.fact_sales(spark, folder, str(tmp_path))
    assert collect_sorted_tuples(
        queries.incremental_fact_merge(spark, folder, str(tmp_path)), "item_mrp"
    ) == [(Decimal("7.00"),)]


def test_price_period_closes_on_price_change_or_delete(spark):
    changes = [
        make_change(1, 0, item_mrp=10.001),
        make_change(2, 1, item_mrp=10.004),
        make_change(3, 2, item_mrp=None),
        make_change(4, 3, item_mrp=99.0),
        make_change(5, 3, item_mrp=12.0),
        make_change(6, 4, change_type="delete"),
        make_change(7, 5, item_mrp=12.0),
    ]
    times = [START_TIME + timedelta(minutes=minute) for minute in range(6)]
    periods = history.price_periods(
        make_input_df(spark, changes[::-1] + changes, "listing_changes")
    )
    assert collect_sorted_tuples(
        periods, "valid_from", "valid_to", "price", "is_current"
    ) == [
        (times[0], times[3], Decimal(10), False),
        (times[3], times[4], Decimal(12), False),
        (times[5], None, Decimal(12), True),
    ]


def test_potential_by_day_uses_latest_change_per_day(spark):
    changes = [
        make_change(1, 0, item_mrp=900.0),
        make_change(2, 1, item_mrp=200.0),
        make_change(3, 2, "new", item_visibility=0.0),
        make_change(4, 3 * MINUTES_PER_DAY, change_type="delete"),
        make_change(5, 3 * MINUTES_PER_DAY, "unknown", change_type="delete"),
    ]
    daily_df = trend.potential_by_day(
        make_input_df(spark, [listing(), listing("I2")]),
        make_input_df(spark, changes, "listing_changes"),
    )
    assert collect_sorted_tuples(daily_df) == [
        (START_TIME.date(), 2, 3, 20, 40),
        (START_TIME.date() + timedelta(days=3), 2, 2, -20, 20),
    ]
