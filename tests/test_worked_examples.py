"""Query tests with expected results calculated by hand, independently of the SQL statements."""

from datetime import date

import pytest

from shelfline.registry import QUERIES
from tests.helpers import (
    HEADER,
    make_change,
    csv_line,
    listing,
    make_numbered_lines,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_top_ten_categories_breaks_ties_alphabetically(run):
    prices = {
        **{f"C{n}": 1000.0 - 10 * n for n in range(9)},
        "Tie B": 500.0,
        "Tie A": 500.0,
        "Last": 10.0,
    }
    rows = [
        listing(category, item_type=category, item_mrp=price)
        for category, price in prices.items()
    ]
    result_df = run("top_ten_categories", raw_sales=rows)
    assert sorted(collect_sorted_tuples(result_df)) == [
        *((n + 1, f"C{n}", 100.0 - n) for n in range(9)),
        (10, "Tie A", 50.0),
    ]


def test_spearman_correlation_uses_average_rank_for_ties(run):
    # Potential ranks 1, 2.5, 2.5, 4 against sales ranks 1, 2, 3.5, 3.5.
    price_sales_pairs = [(1, 1), (2, 5), (2, 6), (9, 6)]
    rows = [
        listing(f"I{n}", item_mrp=price, item_outlet_sales=sales)
        for n, (price, sales) in enumerate(price_sales_pairs)
    ]
    result_df = run("potential_vs_sales", raw_sales=rows, sales_history=rows)
    assert collect_sorted_tuples(result_df, "observations", "spearman") == [
        (4, pytest.approx(3.75 / 4.5))
    ]


def test_outlets_with_equal_potential_share_a_rank(run):
    prices = [
        ("I1", "O1", 100.0),
        ("I2", "O1", 200.0),
        ("I2", "O2", 300.0),
        ("I1", "O3", 100.0),
        ("I1", "O4", 150.0),
    ]
    result_df = run(
        "outlet_scorecard",
        raw_sales=[
            listing(item, outlet, item_mrp=price) for item, outlet, price in prices
        ],
    )
    assert collect_sorted_tuples(result_df.drop("outlet_type")) == [
        ("O1", 2, 50.0, 30, 1, 22.5),
        ("O2", 1, 100.0, 30, 1, 22.5),
        ("O3", 1, 0.0, 10, 4, 22.5),
        ("O4", 1, 0.0, 15, 3, 22.5),
    ]


def test_tier_shelf_index_divides_shelf_share_by_listing_share(run):
    price_visibility_pairs = [
        (10.0, 0.125),
        (10.0, -0.5),
        (200.0, 0.125),
        (200.0, 0.25),
        (200.0, 0.5),
    ]
    rows = [
        listing(f"I{n}", item_mrp=price, item_visibility=visibility)
        for n, (price, visibility) in enumerate(price_visibility_pairs)
    ]
    assert collect_sorted_tuples(run("tier_shelf_index", raw_sales=rows)) == [
        ("O1", "Budget", 1, 0.25, 0.125, 0.5),
        ("O1", "Premium", 3, 0.75, 0.875, pytest.approx(7 / 6)),
    ]


def test_dimension_conflicts_are_detected_after_normalization(run):
    rows = [
        listing(item_fat_content="LF", item_mrp=69.994, outlet_size="NaN"),
        listing(item_type="Jam", item_mrp=69.995),
        listing(item_type=None),
    ]
    assert collect_sorted_tuples(run("dimension_conflicts", raw_sales=rows)) == [
        ("item", "I1", "item_type", 2, "Jam", 1),
        ("item", "I1", "price_tier", 2, "Mid-Range", 1),
    ]


def test_delivery_diff_ignores_outlets_not_in_delivery(run):
    lines = [
        HEADER,
        csv_line("same"),
        csv_line("dearer", item_mrp=120.0),
        csv_line("new"),
    ]
    raw_rows = [
        listing("same"),
        listing("dearer"),
        listing("gone"),
        listing("elsewhere", "O2"),
    ]
    result_df = run(
        "delivery_diff",
        raw_sales=raw_rows,
        catalog_lines=make_numbered_lines({"a.csv": lines}),
    )
    assert collect_sorted_tuples(
        result_df, "item_identifier", "diff_kind", "old_price", "new_price"
    ) == [
        ("dearer", "changed", 100.0, 120.0),
        ("gone", "removed", 100.0, None),
        ("new", "added", None, 100.0),
    ]


def test_repairs_are_counted_by_outlet(run):
    rows = [
        listing(item_visibility=0.25),
        listing(
            "I2",
            item_visibility=0.0,
            item_mrp=300.0,
            item_weight=None,
            item_fat_content="LF",
            outlet_size=" ",
        ),
        listing(outlet="O2", item_visibility=0.25),
    ]
    assert collect_sorted_tuples(run("repairs_by_outlet", raw_sales=rows)) == [
        ("O1", 2, 1, 1, 1, 1, 0.75),
        ("O2", 1, 0, 0, 0, 0, 0.0),
    ]


def test_imputed_weight_is_compared_with_observed_weights_of_same_item(run):
    weights = [
        ("I1", 2.0),
        ("I2", 4.0),
        ("I3", 9.0),
        ("I1", None),
        ("I3", None),
        ("I4", None),
    ]
    result_df = run(
        "weight_fill_accuracy",
        raw_sales=[listing(item, item_weight=weight) for item, weight in weights],
    )
    assert collect_sorted_tuples(result_df) == [("Tea", 4.0, 3, 2, 3.5)]


def test_visibility_mean_preserves_full_precision(run):
    visibilities_by_type = {
        "third": (0.25, 0.25, 0.5),
        "half": (0.0018, 0.0019),
        "tiny": (1e-30, 1e-30),
        "huge": (1e200, 3e200),
    }
    rows = [
        listing(item_type=item_type, item_visibility=value)
        for item_type, values in visibilities_by_type.items()
        for value in values
    ]
    means = dict(
        collect_sorted_tuples(
            run("impute_visibility_mean", sales_history=rows), "item_type", "fill_value"
        )
    )
    assert means == {"third": 1 / 3, "half": 0.00185, "tiny": 1e-30, "huge": 2e200}


def test_stream_quality_monitor_counts_unique_changes_and_duplicates_separately(run):
    late_change = make_change(1, 0, delay=61, item_weight=None, item_fat_content="Lite")
    changes = [
        late_change,
        late_change,
        make_change(2, 1, delay=60, item_visibility=0.0),
        make_change(3, 24 * 60, change_type="delete"),
    ]
    assert collect_sorted_tuples(
        run("stream_quality_monitor", listing_changes=changes)
    ) == [
        (date(2024, 1, 1), 2, 1, 1, 0, 1, 0, 1, 1),
        (date(2024, 1, 2), 1, 0, 0, 1, 0, 0, 0, 0),
    ]


def test_potential_bridge_has_a_step_for_each_change_category(run):
    raw_rows = [listing(item) for item in ("kept", "moved", "gone", "blanked")]
    changes = [
        make_change(1, 0, "moved", item_mrp=120.0, item_visibility=0.25),
        make_change(2, 0, "gone", change_type="delete"),
        make_change(3, 0, "blanked", item_mrp=None),
        make_change(4, 0, "new", item_mrp=70.0, item_visibility=0.0),
        make_change(5, 0, "never listed", "O2", change_type="delete"),
    ]
    result_df = run("potential_bridge", raw_sales=raw_rows, listing_changes=changes)
    assert collect_sorted_tuples(result_df) == [("O1", 40, 7, 10, 2, 18, -10, 47)]


def test_format_effects_sum_to_difference_from_chain_average(run):
    # The chain averages 1.5 fact rows per outlet and a potential of 40 per row. I1 has a mean price of 100 and a mean potential of 50.
    rows = [
        listing("I1", "O1", item_mrp=80.0, item_visibility=0.5, outlet_type="Kiosk"),
        listing("I1", "O2", item_mrp=120.0, item_visibility=0.5),
        listing("I2", "O2", item_mrp=80.0, item_visibility=0.25),
    ]
    assert collect_sorted_tuples(run("format_potential_drivers", raw_sales=rows)) == [
        ("Grocery Store", 1, 80.0, 20.0, -10.0, 10.0, 0.0),
        ("Kiosk", 1, 40.0, -20.0, 10.0, -10.0, 0.0),
    ]
