"""Test that scans of large tables are kept to a minimum and that sharing a scan preserves results."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfline.plans.changes import merge
from shelfline.plans.cleaning.repairs import ALL_REPAIRS, Cleaner
from shelfline.plans.dashboard.serving import refresh_dashboard
from shelfline.plans.marts.build import build_from_raw
from shelfline.plans.merchandising.rankings import top_items_per_outlet
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table
from shelfline.sql_statements import statement
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    make_change,
    make_input_df,
    listing,
    plan_of,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write input tables with null keys, null labels and non-finite numbers, duplicating every row."""
    tables = generate_edge_case_tables(seed=21)
    duplicated_tables = {
        name: tables[name] * 2 for name in ("raw_sales", "listing_changes")
    }
    return write_tables(tmp_path_factory.mktemp("data"), **duplicated_tables)


@pytest.fixture
def marts(spark, folder, tmp_path):
    store = open_store(spark, str(tmp_path), "marts")
    build_from_raw(read_table(spark, folder, "raw_sales"), store)
    return store


@pytest.fixture
def computed(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is written to Parquet, counted or collected."""
    captured_dfs = []

    def spy_on(action: Callable, get_df: Callable) -> Callable:
        return lambda instance, *args: captured_dfs.append(get_df(instance)) or action(
            instance, *args
        )

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        spy_on(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    for action in ("count", "collect"):
        monkeypatch.setattr(
            df_class, action, spy_on(getattr(df_class, action), lambda df: df)
        )
    return captured_dfs


def count_table_scans(dfs: list[DataFrame], table: str) -> int:
    return len(re.findall(rf"Location: .*/{table}[/.]", "".join(map(plan_of, dfs))))


@pytest.mark.parametrize("copies", [0, 2])
def test_jointly_fitted_fill_values_match_individually_fitted_values(
    either_session, copies
):
    edge_case_rows = [
        listing(
            item_type="Bare",
            item_weight=NAN,
            item_visibility=0.0,
            outlet_type="Kiosk",
            outlet_size=" ",
        ),
        listing(
            item_type="Vast", item_weight=-0.0, item_visibility=2500.5, outlet_type=None
        ),
        listing(item_type=None, item_weight=INF, item_visibility=INF, outlet_size=None),
    ]
    raw_df = make_input_df(
        either_session,
        [*generate_edge_case_tables(seed=22)["raw_sales"], *edge_case_rows] * copies,
    ).coalesce(1)
    fill_tables = Cleaner.learn(raw_df).tables
    for repair in ALL_REPAIRS:
        assert collect_sorted_tuples(fill_tables[repair.fill]) == collect_sorted_tuples(
            repair.learn(raw_df).entries
        )


def test_unmatched_changes_are_quarantined_once_even_if_superseded(spark, store):
    build_from_raw(
        make_input_df(spark, [listing(), listing(None), listing(outlet=None)]), store
    )
    unmatched_keys = [
        (None, "O1"),
        ("I1", None),
        (None, None),
        ("new", "O1"),
        ("I1", ""),
    ] * 2
    rejected = [
        make_change(index, index, *key) for index, key in enumerate(unmatched_keys)
    ]
    accepted = [
        make_change(20, 5, item_mrp=7.0),
        make_change(21, 4, change_type="delete"),
    ]
    for batch in ([], [*rejected, *accepted] * 2):
        merged_df = merge.merge_into_facts(
            make_input_df(spark, batch, "listing_changes"), store
        )
    assert collect_sorted_tuples(
        merged_df, "item_id", "outlet_id", "item_mrp", "change_id"
    ) == [("I1", "O1", 7, 20)]
    assert_same_rows(
        store.read(merge.QUARANTINE_TABLE),
        make_input_df(spark, rejected, "listing_changes"),
    )
