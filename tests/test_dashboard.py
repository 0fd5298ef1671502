import pytest

from shelfline.plans.cleaning.repairs import clean
from shelfline.plans.dashboard import insights, queries
from shelfline.plans.exploration.queries import avg_sales_by_outlet
from shelfline.plans.marts.build import build_marts
from shelfline.sources.store import open_store
from shelfline.sources.tables import read_table
from shelfline.sql_statements import statement
from tests.helpers import listing, collect_sorted_tuples, write_tables

EXPECTED_SUMMARIES = {
    "price tiers": "Premium items hold the most potential, $4,500, while Budget items make up 50% of the catalogue.",
    "outlets": (
        "The strongest group of outlets is Grocery Store in Tier 1 cities, with $4,515 of potential from 3 items."
    ),
    "shelf space": "Jam gets the most shelf space per listing and Tins the least.",
    "categories": "Jam leads with $4,500 of potential, and Jam yields the most per item.",
}


@pytest.fixture(scope="module")
def small_chain(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        raw_sales=[
            listing("I1", item_mrp=50.0),
            listing("I2", item_mrp=100.0),
            listing("I3", item_mrp=9000.0, item_visibility=0.5, item_type="Jam"),
            listing(
                "I4",
                "O2",
                item_mrp=20.0,
                item_visibility=0.05,
                item_type="Tins",
                outlet_location_type="Tier 2",
            ),
        ],
    )


def test_generates_and_stores_insight_summaries(spark, small_chain, tmp_path):
    assert (
        dict(collect_sorted_tuples(queries.insight_sentences(spark, small_chain)))
        == EXPECTED_SUMMARIES
    )
    queries.dashboard_insights(spark, small_chain, str(tmp_path))
    assert (
        dict(
            collect_sorted_tuples(
                open_store(spark, str(tmp_path), "insights").read("insight_sentences")
            )
        )
        == EXPECTED_SUMMARIES
    )


def test_empty_catalogue_returns_no_finding_message(spark, tmp_path):
    summaries_df = queries.insight_sentences(spark, write_tables(tmp_path))
    assert dict(collect_sorted_tuples(summaries_df)) == dict.fromkeys(
        EXPECTED_SUMMARIES, insights.NO_FINDING_MESSAGE
    )


@pytest.mark.parametrize(
    ("query", "first_column"),
    [
        (queries.price_tier_breakdown, ["Budget", "Mid-Range", "Premium"]),
        (queries.shelf_by_category, ["Jam", "Tea", "Tins"]),
        (queries.revenue_by_category, ["Jam", "Tea", "Tea", "Tins"]),
        (queries.tier_by_outlet, ["Tier 1", "Tier 1", "Tier 1", "Tier 2"]),
    ],
)
def test_datasets_are_sorted_in_display_order(spark, small_chain, query, first_column):
    assert [row[0] for row in query(spark, small_chain).collect()] == first_column


def test_bar_chart_rows_are_sorted_ascending(spark, tmp_path):
    amounts = {"a": 90.0, "b": 30.0, "c": 60.0}
    rows = [
        listing(name, name, outlet_type=name, item_mrp=x, item_outlet_sales=x)
        for name, x in amounts.items()
    ]
    folder = write_tables(tmp_path, raw_sales=rows, sales_history=rows)
    assert [
        row.outlet_type for row in queries.outlet_type_totals(spark, folder).collect()
    ] == ["b", "c", "a"]
    assert [row.label for row in avg_sales_by_outlet(spark, folder).collect()] == [
        "Small",
        "b",
        "c",
        "a",
    ]


def test_chart_totals_sum_rounded_table_values(spark, tmp_path):
    half_dollar_rows = [
        listing(outlet=tier, outlet_location_type=tier, item_mrp=5.0)
        for tier in ("Tier 1", "Tier 2")
    ]
    folder = write_tables(tmp_path, raw_sales=half_dollar_rows)
    assert collect_sorted_tuples(queries.outlet_type_totals(spark, folder)) == [
        ("Grocery Store", 2.0)
    ]
    assert queries.executive_kpis(spark, folder).first().total_potential == 1.0
