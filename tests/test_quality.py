from collections import Counter

from shelfline.plans.cleaning.repairs import clean
from shelfline.plans.marts.build import build_marts
from shelfline.plans.quality import audits, suspects
from shelfline.plans.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    find_failing_values,
    run_checks,
)
from shelfline.plans.quality.model_tests import MODEL_TESTS, run_model_tests
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    make_input_df,
    listing,
    make_df,
    collect_sorted_tuples,
)


def test_model_test_counts_by_check_type():
    assert Counter(check.name for check in set(MODEL_TESTS)) == {
        "not_null": 36,
        "accepted_values": 9,
        "unique": 5,
        "relationships": 2,
    }


def test_each_check_type_reports_failure_count_and_failing_values(spark):
    models = {
        "child": make_df(
            spark, "key string", zip(["a", "a", "a", "b", "x", "x", "y", None, None])
        ),
        "parent": make_df(spark, "key string", zip(["a", "b", None])),
    }
    checks = [
        NotNull("child", "key"),
        Unique("child", "key"),
        AcceptedValues("child", "key", ("a", "b")),
        Relationship("child", "key", "parent"),
        Unique("parent", "key"),
    ]
    assert collect_sorted_tuples(
        run_checks(models, checks), "model", "test_name", "failures", "passed"
    ) == [
        ("child", "accepted_values", 2, False),
        ("child", "not_null", 2, False),
        ("child", "relationships", 3, False),
        ("child", "unique", 2, False),
        ("parent", "unique", 0, True),
    ]
    assert collect_sorted_tuples(
        find_failing_values(models, checks), "test_name", "failing_value", "row_count"
    ) == [
        ("accepted_values", "x", 2),
        ("accepted_values", "y", 1),
        ("not_null", None, 2),
        ("relationships", "x", 2),
        ("relationships", "y", 1),
        ("unique", "a", 3),
        ("unique", "x", 2),
    ]


def test_valid_models_pass_and_missing_dimension_row_fails(spark, store):
    models = build_marts(make_input_df(spark, [listing("I1"), listing("I2")]), store)
    assert run_model_tests(models).passed
    run = run_model_tests(
        models | {"dim_product": models["dim_product"].where("item_id = 'I1'")}
    )
    assert (run.passed, run.failed, run.results.count()) == (
        False,
        ("relationships(fact_sales.product_key)",),
        52,
    )


def test_every_row_either_passes_or_is_quarantined(spark, store):
    cleaned_df = clean(
        make_input_df(
            spark, [listing(), *generate_edge_case_tables(seed=5)["raw_sales"]]
        )
    )
    quarantined_df = audits.quarantine(cleaned_df, store)
    valid_df = store.read("passed_rows")
    assert_same_rows(valid_df.union(quarantined_df.drop("failed_tests")), cleaned_df)
    assert quarantined_df.where("size(failed_tests) = 0").count() == 0
    assert valid_df.count() == valid_df.dropna().count() > 0


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    rows = [
        listing(item_type=name)
        for name in ("Tea", "Tea", "Tea", "tea", " TEA ", " TEA ", "Teas", None)
    ]
    assert collect_sorted_tuples(
        suspects.find_spelling_variants(make_input_df(spark, rows))
    ) == [
        ("item_type", " TEA ", 2, "Tea", 3),
        ("item_type", "tea", 1, "Tea", 3),
    ]


def test_unit_and_decimal_point_errors_are_flagged_as_outliers(spark):
    rows = [listing(outlet=f"O{index}") for index in range(3)]
    rows += [
        listing(outlet="grams", item_weight=5000.0),
        listing(outlet="tenth", item_mrp=10.0),
    ]
    rows += [listing(outlet="free", item_mrp=0.0), listing("heavy", item_weight=5000.0)]
    assert collect_sorted_tuples(
        suspects.find_outlier_measures(make_input_df(spark, rows))
    ) == [
        ("I1", "grams", "item_weight", 5000.0, 5.0),
        ("I1", "tenth", "item_mrp", 10.0, 100.0),
    ]
