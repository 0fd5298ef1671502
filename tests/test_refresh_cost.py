"""Test that warehouse refreshes limit shuffled data and that these optimisations preserve results."""

import re

import pytest

from shelfline.plans.changes import merge
from shelfline.plans.dashboard.serving import refresh_dashboard
from shelfline.plans.marts.build import build_from_raw
from shelfline.plans.quality import checks
from shelfline.sources.store import Store
from shelfline.sources.tables import read_table
from shelfline.sql_statements import statement
from tests.helpers import (
    assert_same_rows,
    make_change,
    make_input_df,
    listing,
    make_df,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write one large outlet with many price ties, plus more small outlets of distinct types than fit in one bitmap."""
    large_outlet_rows = [
        listing(f"I{item}", "large", item_mrp=item % 400 / 2) for item in range(2800)
    ]
    small_outlet_rows = [
        listing(f"I{item}", f"O{outlet}", outlet_type=f"T{outlet}" if outlet else None)
        for outlet in range(70)
        for item in range(outlet % 3 + 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        raw_sales=[*large_outlet_rows, *small_outlet_rows],
    )


@pytest.fixture(scope="module")
def marts(strained, folder, tmp_path_factory):
    store = Store(strained, str(tmp_path_factory.mktemp("warehouse") / "marts"))
    build_from_raw(read_table(strained, folder, "raw_sales"), store)
    return store.snapshot()


def test_item_listed_in_every_outlet_spans_few_files(marts):
    assert (
        marts.read("fact_sales")
        .where("item_id = 'I0'")
        .select("_metadata.file_path")
        .distinct()
        .count()
        == 4
    )


def test_merge_prunes_unused_columns_but_quarantines_full_records(
    strained, marts, monkeypatch
):
    captured_columns = []
    original_record_newer = merge.record_newer
    monkeypatch.setattr(
        merge,
        "record_newer",
        lambda *args: captured_columns.extend(args[-1].columns)
        or original_record_newer(*args),
    )
    changes_df = make_input_df(
        strained,
        [make_change(1, 0, item_mrp=700.0), make_change(2, 0, "unknown")],
        "listing_changes",
    )
    merged_df = merge.merge_into_facts(changes_df, marts.store)
    assert collect_sorted_tuples(
        merged_df.where("change_id IS NOT NULL"), "item_id", "outlet_id", "item_mrp"
    ) == [("I1", "O1", 700)]
    assert_same_rows(
        marts.store.read(merge.QUARANTINE_TABLE), changes_df.where("change_id = 2")
    )
    assert "item_mrp" in captured_columns and "outlet_size" not in captured_columns


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(checks, "key_hash", lambda columns: "bigint(length(key))")
    models = {
        "model": make_df(
            spark, "key string", zip(["a", "a", "b", "cd", "ef", "ghi", None, None])
        )
    }
    failures_df = checks.find_failing_values(models, [checks.Unique("model", "key")])
    assert collect_sorted_tuples(failures_df, "failing_value", "row_count") == [
        ("a", 2)
    ]
