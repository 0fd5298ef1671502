import math
import random

import pytest

from shelfline.plans.exploration import breadth, chain, profile, queries, sales
from shelfline.sources.tables import SchemaError
from shelfline.sql_statements import statement
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    NAN,
    collect_by_key,
    make_input_df,
    listing,
    make_df,
    collect_sorted_tuples,
    write_tables,
)


def test_describe_numeric_interpolates_quartiles_and_ignores_missing_values(spark):
    values = (1, 2, 4, 10, NAN, None)
    df = make_df(
        spark,
        "`a.b c` double, empty int, label string",
        [(value, None, "x") for value in values],
    )
    assert collect_sorted_tuples(profile.describe_numeric(df)) == [
        ("a.b c", 4, 4.25, pytest.approx(4.0311288741), 1.0, 1.75, 3.0, 5.5, 10.0),
        ("empty", 0, *[None] * 7),
    ]


def test_histogram_keeps_empty_bins_and_widens_range_for_constant_column(spark):
    df = make_df(spark, "x double", zip([1, 2, 2, 10, None]))
    assert collect_sorted_tuples(
        profile.compute_histograms(
            df, {"spread": "x", "flat": "sign(x)", "none": "double(NULL)"}, bins=3
        )
    ) == [
        ("flat", 0, 0.5, pytest.approx(5 / 6), 0),
        ("flat", 1, pytest.approx(5 / 6), pytest.approx(7 / 6), 4),
        ("flat", 2, pytest.approx(7 / 6), 1.5, 0),
        ("spread", 0, 1.0, 4.0, 3),
        ("spread", 1, 4.0, 7.0, 0),
        ("spread", 2, 7.0, 10.0, 1),
    ]


def test_tied_prices_share_quartile_band_and_leave_others_empty(spark):
    bands_df = chain.price_quartile_bands(
        make_input_df(
            spark, [listing(item_mrp=price) for price in (5.0, 5.0, 5.0, 5.0, 9.0)]
        )
    )
    assert collect_sorted_tuples(bands_df, "band", "row_count") == [
        (1, 4),
        (2, 0),
        (3, 0),
        (4, 1),
    ]


def test_eda_report_requires_sales_column(spark, store):
    with pytest.raises(SchemaError, match="item_outlet_sales"):
        sales.publish_eda_report(make_input_df(spark, [listing()]), store)


def test_approx_profile_is_within_error_bounds(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        listing(item_mrp=rng.expovariate(1), item_visibility=rng.choice([0.0, -0.0]))
        for _ in range(150_000)
    ]
    rows = [
        row | {"item_weight": None}
        for row in rows + generate_edge_case_tables(seed=9)["raw_sales"]
    ]
    result = collect_by_key(
        queries.approx_profile(spark, write_tables(tmp_path, raw_sales=rows)),
        "column_name",
    )

    assert list(result.pop("item_weight").values()) == [
        "item_weight",
        0,
        None,
        None,
        0,
        None,
        None,
        None,
    ]
    assert set(result) == {"item_visibility", "item_mrp", "outlet_establishment_year"}
    for column, stats in result.items():
        values = [
            row[column]
            for row in rows
            if row[column] is not None and math.isfinite(row[column])
        ]
        assert (stats["value_count"], stats["min_value"], stats["max_value"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert stats["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.03)
        for name, quantile in (("q1", 0.25), ("median_value", 0.5), ("q3", 0.75)):
            assert sum(value < stats[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value > stats[name] for value in values) <= (
                1.005 - quantile
            ) * len(values)


def test_approx_breadth_is_close_to_exact_distinct_count(spark, tmp_path):
    rows = generate_edge_case_tables(seed=10)["raw_sales"] + [
        listing(f"N{i}", "flagship") for i in range(60_000)
    ]
    items_by_group = {}
    for row in rows:
        if row["item_identifier"] is not None and row["outlet_identifier"] is not None:
            for group in [
                ("chain", "all"),
                *((scope, row[scope]) for scope in breadth.SCOPES),
            ]:
                items_by_group.setdefault(group, []).append(row["item_identifier"])
    result = collect_sorted_tuples(
        queries.approx_catalog_breadth(spark, write_tables(tmp_path, raw_sales=rows))
    )
    assert {(scope, label): metrics for scope, label, *metrics in result} == {
        group: [len(item_ids), pytest.approx(len(set(item_ids)), rel=0.05)]
        for group, item_ids in items_by_group.items()
        if group[1] is not None
    }


def test_incremental_breadth_counts_new_items_and_ignores_duplicates(spark, store):
    def append_and_estimate(item_numbers):
        breadth.append_sketches(
            make_input_df(spark, [listing(f"N{i}") for i in item_numbers]), store
        )
        return collect_sorted_tuples(
            breadth.estimate_breadth(store).where("scope = 'chain'"),
            "row_count",
            "breadth",
        )[0]

    assert append_and_estimate([]) == (0, 0)
    _, estimate = append_and_estimate(range(40_000))
    assert append_and_estimate(range(30_000, 0, -1)) == (70_000, estimate)
    assert append_and_estimate(range(40_000, 60_000)) == (
        90_000,
        pytest.approx(60_000, rel=0.05),
    )
