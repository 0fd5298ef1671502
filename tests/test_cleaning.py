import random

import pytest

from shelfline.plans.cleaning import queries
from shelfline.plans.cleaning.gate import (
    CLEAN_TABLE,
    clean_and_publish,
    count_violations,
)
from shelfline.plans.cleaning.repairs import Cleaner, clean
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    collect_by_key,
    make_input_df,
    listing,
    collect_records,
    collect_sorted_tuples,
    write_tables,
)

VALID_LISTINGS = [
    listing(item_fat_content="LF", item_weight=None),
    listing(item_fat_content="reg", item_visibility=0.0),
]


def clean_column_values(spark, column, group_column, pairs):
    """Clean rows built from (group, value) pairs and return the column's values in input order."""
    rows = [
        listing(f"I{i:03}", **{group_column: group, column: value})
        for i, (group, value) in enumerate(pairs)
    ]
    return [
        value
        for _, value in collect_sorted_tuples(
            clean(make_input_df(spark, rows)), "item_identifier", column
        )
    ]


def test_imputes_missing_weight_with_category_median(spark):
    known = [("Tea", 1.0), ("Tea", 2.0), ("Tea", 4.0), ("Tea", 9000.0), (None, 3.0)]
    missing = [("Tea", None), ("Tea", NAN), ("Tea", INF), ("tea", None), (None, None)]
    assert clean_column_values(spark, "item_weight", "item_type", known + missing)[
        5:
    ] == [3.0, 3.0, 3.0, None, None]


def test_imputes_only_zero_visibility_with_mean_of_positive_values(spark):
    rows = [
        ("Tea", 0.0),
        ("Tea", -0.0),
        ("Tea", 0.25),
        ("Tea", 0.5),
        ("Tea", -1.0),
        ("Tea", NAN),
        ("Jam", 0.0),
    ]
    assert clean_column_values(spark, "item_visibility", "item_type", rows) == [
        0.375,
        0.375,
        0.25,
        0.5,
        -1.0,
        None,
        None,
    ]


def test_imputes_missing_size_with_outlet_type_mode(spark):
    known = [("tied", "Small"), ("tied", "High"), (None, "Small")]
    missing = [
        ("tied", None),
        ("tied", " "),
        ("tied", "NaN"),
        ("tied", "NaN"),
        ("sizeless", ""),
        (None, None),
    ]
    assert (
        clean_column_values(spark, "outlet_size", "outlet_type", known + missing)[3:]
        == ["High"] * 4 + ["N/A"] * 2
    )


def test_clean_handles_too_many_categories_to_inline(spark):
    pairs = [(f"C{i}", weight) for i in range(200) for weight in (float(i), None)]
    assert clean_column_values(spark, "item_weight", "item_type", pairs) == [
        i // 2 for i in range(400)
    ]


def test_clean_is_idempotent(spark):
    cleaned_df = clean(make_input_df(spark, VALID_LISTINGS))
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_cleaner_applies_fitted_statistics_to_new_rows(spark):
    cleaner = Cleaner.learn(make_input_df(spark, [listing()]))
    new_rows = [
        listing(item_weight=None, item_visibility=0.0, outlet_size=None),
        listing("I2", item_weight=99.0),
    ]
    assert collect_records(cleaner.clean(make_input_df(spark, new_rows))) == [
        listing(),
        new_rows[1],
    ]


def test_failed_quality_gate_preserves_clean_table_and_reports_all_failures(
    spark, store
):
    accepted = clean_and_publish(make_input_df(spark, VALID_LISTINGS), store)
    assert accepted.passed
    invalid_rows = [
        listing(item_fat_content="Lite", item_type="Jam", item_weight=None),
        listing(item_fat_content=None),
    ]
    rejected = clean_and_publish(make_input_df(spark, invalid_rows), store)
    assert rejected.failures == {"fat_values": 4, "weight_filled": 1}
    assert rejected.rows.count() == 2
    assert_same_rows(store.read(CLEAN_TABLE), accepted.rows)


def test_each_quality_check_detects_violations(spark):
    invalid_df = make_input_df(
        spark, [listing(item_weight=None, outlet_size=None, item_visibility=0.0)]
    )
    assert count_violations(make_input_df(spark, [listing()] * 4), invalid_df) == {
        "fat_values": 1,
        "weight_filled": 1,
        "size_filled": 1,
        "no_zero_visibility": 1,
        "row_count": 3,
    }


def test_quality_gate_publishes_only_passing_source(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data", raw_sales=VALID_LISTINGS, sales_history=VALID_LISTINGS[:1]
    )
    report_df = queries.clean_quality_gate(spark, folder, str(tmp_path))
    assert set(collect_sorted_tuples(report_df, "source_table", "publishable")) == {
        ("raw_sales", True),
        ("sales_history", False),
    }
    assert open_store(spark, str(tmp_path), "clean").read(CLEAN_TABLE).count() == 2
    assert not open_store(spark, str(tmp_path), "clean_history").snapshot().tables


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.impute_weight_median, "item_weight"),
        (queries.impute_size_mode, "outlet_size"),
        (queries.impute_visibility_mean, "item_visibility"),
    ],
)
def test_imputation_writes_all_rows_and_changes_only_target_column(
    spark, tmp_path, query, column
):
    valid_row = listing(item_outlet_sales=1.0)
    dirty_row = valid_row | {
        "item_weight": None,
        "outlet_size": "",
        "item_visibility": 0.0,
        "item_fat_content": "LF",
    }
    query(
        spark,
        write_tables(tmp_path / "data", sales_history=[valid_row, dirty_row]),
        str(tmp_path),
    )
    stored_df = open_store(spark, str(tmp_path), "imputed").read(
        f"sales_history_{column}_filled"
    )
    assert_same_rows(
        stored_df,
        make_input_df(
            spark, [valid_row, dirty_row | {column: valid_row[column]}], "sales_history"
        ),
    )


def test_approx_median_rank_error_is_within_half_percent(spark, tmp_path):
    rng = random.Random(1)
    known_weights = {
        "Tea": [rng.lognormvariate(0, 2) for _ in range(30_000)],
        "Jam": [1.0, 2.0],
        "Tins": [5.0],
        "Air": [],
    }
    rows = [
        listing(item_type=category, item_weight=w)
        for category, weights in known_weights.items()
        for w in [*weights, None, NAN]
    ]
    folder = write_tables(
        tmp_path / "data", raw_sales=[*rows, listing(item_type=None, item_weight=None)]
    )
    report = collect_by_key(
        queries.approx_weight_imputation(spark, folder, str(tmp_path)), "item_type"
    )
    stored_df = open_store(spark, str(tmp_path), "imputed").read(
        "raw_sales_item_weight_filled"
    )

    assert report.pop("Air") == {
        "item_type": "Air",
        "known_rows": 0,
        "fill_weight": None,
        "filled_rows": 0,
    }
    assert set(report) == {"Tea", "Jam", "Tins"}
    for category, row in report.items():
        weights, fill_weight = known_weights[category], row["fill_weight"]
        assert (row["known_rows"], row["filled_rows"]) == (len(weights), 2)
        assert max(
            sum(w < fill_weight for w in weights), sum(w > fill_weight for w in weights)
        ) <= 0.505 * len(weights)
        stored_weights = (
            stored_df.where(stored_df.item_type == category)
            .toArrow()["item_weight"]
            .to_pylist()
        )
        assert sorted(stored_weights) == sorted([*weights, fill_weight, fill_weight])
    assert_same_rows(
        stored_df.drop("item_weight"),
        read_table(spark, folder, "raw_sales").drop("item_weight"),
    )
