import re
from decimal import Decimal

import pytest

from shelfline.plans.cleaning.repairs import clean
from shelfline.plans.dashboard.metrics import approximate_kpis
from shelfline.plans.marts import models
from shelfline.plans.marts.build import (
    MART_TABLES,
    ModelBuildError,
    build_from_raw,
    build_marts,
)
from shelfline.plans.marts.star import (
    DerivedStarSchema,
    StoredStarSchema,
    read_star_schema,
)
from shelfline.sources.store import Store
from shelfline.sources.tables import SchemaError
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    data_dir,
    make_input_df,
    listing,
    plan_of,
    collect_sorted_tuples,
)


def test_staging_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    rows = [
        listing(
            item_mrp=69.995,
            item_weight=-1.0005,
            item_visibility=1e9,
            outlet_establishment_year=1999,
        )
    ]
    staged_df = models.stg_sales(make_input_df(spark, rows), as_of_year=2030)
    assert collect_sorted_tuples(
        staged_df,
        "item_mrp",
        "item_weight_kg",
        "item_shelf_fraction",
        "outlet_age_years",
    ) == [(Decimal("70.00"), Decimal("-1.001"), None, 31)]


def test_fact_sales_deduplicates_to_min_row_and_uses_item_price_tier(spark, store):
    marts = build_marts(
        make_input_df(
            spark,
            [
                listing("I1", "O1", item_mrp=150.004, item_visibility=0.0003),
                listing("I1", "O1", item_mrp=150.001, item_visibility=0.9),
                listing("I1", "O1", item_mrp=None, item_visibility=0.0001),
                listing("I1", None, item_mrp=10.0),
                listing(None, "O1"),
            ],
        ),
        store,
    )
    assert collect_sorted_tuples(
        marts["fact_sales"], "price_tier", "item_mrp", "weighted_revenue_potential"
    ) == [("Budget", Decimal("150.00"), Decimal("0.0450"))]
    assert marts["dim_product"].where("product_key IS NULL").count() == 1


def test_marts_are_independent_of_input_row_order(spark, store):
    rows = generate_edge_case_tables(seed=3)["raw_sales"]
    expected = build_marts(clean(make_input_df(spark, rows)), store)
    actual = build_marts(clean(make_input_df(spark, rows[::-1]).repartition(5)), store)
    for table in MART_TABLES:
        assert_same_rows(actual[table], expected[table])


def test_derived_star_schema_matches_stored_star_schema(spark, store):
    raw_df = make_input_df(spark, generate_edge_case_tables(seed=4)["raw_sales"])
    build_marts(clean(raw_df), store)
    attributes = (
        "item_category",
        "price_tier",
        "outlet_type",
        "outlet_tier",
        "outlet_size",
        "outlet_year_opened",
    )
    derived_df = DerivedStarSchema(raw_df).facts_with(*attributes)
    assert_same_rows(
        derived_df,
        StoredStarSchema(store.snapshot())
        .facts_with(*attributes)
        .select(*derived_df.columns),
    )


def test_derived_star_schema_prunes_unused_columns(spark):
    facts_df = read_star_schema(spark, data_dir("sf0.001")).facts_with("price_tier")
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan_of(facts_df))
    assert sorted(re.findall(r"(\w+):", schema) for schema in read_schemas) == [
        ["item_identifier", "item_mrp"],
        [
            "item_identifier",
            "item_visibility",
            "item_type",
            "item_mrp",
            "outlet_identifier",
        ],
        ["item_type", "mean_visibility"],
    ]


def test_facts_use_hash_deduplication_and_broadcast_outlet_join(strained, tmp_path):
    derived_star = read_star_schema(strained, data_dir("sf0.001"))
    store = Store(strained, str(tmp_path))
    assert "Sort" not in plan_of(derived_star.facts)
    build_marts(make_input_df(strained, [listing()]), store)
    for star_schema in (derived_star, StoredStarSchema(store.snapshot())):
        assert set(
            re.findall(r"\w+Join", plan_of(star_schema.facts_with("outlet_tier")))
        ) == {"BroadcastHashJoin"}


def test_facts_are_bucketed_in_two_shuffles_before_adding_surrogate_keys(
    strained, tmp_path, written_plans
):
    raw_df = make_input_df(strained, generate_edge_case_tables(seed=5)["raw_sales"])
    store = Store(strained, str(tmp_path))
    facts_df = build_from_raw(raw_df, store)["fact_sales"]
    exchanges = re.findall(
        r"\) Exchange\nInput .*outlet_id.*", written_plans["fact_sales"]
    )
    assert len(exchanges) == 2 and not re.search(
        "fact_key|outlet_key", "".join(exchanges)
    )
    assert len(facts_df.inputFiles()) == len(store.snapshot().folders("fact_sales"))
    assert_same_rows(facts_df, build_marts(clean(raw_df), store)["fact_sales"])


def test_approximate_kpis_aggregate_facts_by_item_before_product_join(strained):
    plan = plan_of(approximate_kpis(read_star_schema(strained, data_dir("sf0.001"))))
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert len([exchange for exchange in exchanges if "outlet_id" in exchange]) == 1


def test_all_staging_and_mart_columns_have_comments(spark, store):
    build_marts(make_input_df(spark, [listing()]), store)
    store.snapshot().create_views()
    for model in ("stg_sales", *MART_TABLES):
        assert all(
            column["comment"]
            for column in collect_by_key(
                spark.sql(f"DESCRIBE {model}"), "col_name"
            ).values()
        )


def test_build_marts_rejects_mismatched_column_types(spark, store):
    with pytest.raises(SchemaError, match="item_mrp is string"):
        build_marts(
            make_input_df(spark, [])
            .drop("item_mrp")
            .selectExpr("*", "'1' AS item_mrp"),
            store,
        )


def test_dimension_failure_skips_fact_table_and_publishes_nothing(
    spark, store, monkeypatch
):
    build_marts(make_input_df(spark, [listing("old")]), store)
    monkeypatch.setattr(
        models, "dim_outlet", lambda staged_df: staged_df.select("no_such_column")
    )
    with pytest.raises(ModelBuildError) as exc_info:
        build_marts(make_input_df(spark, [listing("new")]), store)
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        ["dim_outlet"],
        ["fact_sales"],
    )
    assert collect_sorted_tuples(store.read("dim_product"), "item_id") == [("old",)]
