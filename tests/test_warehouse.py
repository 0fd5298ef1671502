"""Test repeated builds, updates and queries against a persistent warehouse."""

from datetime import timedelta
from decimal import Decimal

import pytest

from shelfline.cli import main
from shelfline.plans.changes import merge, upkeep
from shelfline.plans.marts.names import publish_views, get_view_names
from shelfline.registry import QUERIES
from shelfline.sources.store import open_store
from tests.helpers import (
    HEADER,
    START_TIME,
    collect_by_key,
    make_change,
    csv_line,
    make_input_df,
    listing,
    make_numbered_lines,
    collect_sorted_tuples,
    write_files,
    write_tables,
)

CATALOGUE = [listing("I1"), listing("I2", item_mrp=50.0, item_fat_content="Regular")]
CHANGES = [
    make_change(1, 0, item_mrp=700.0, item_visibility=0.0),
    make_change(2, 9, "unknown"),
]


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path / "data", raw_sales=CATALOGUE, listing_changes=CHANGES)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "a warehouse")


def test_updates_to_ingested_data_are_visible_to_registered_queries_and_sql(
    spark, tmp_path, folder, warehouse
):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": [HEADER, *(",".join(map(str, row.values())) for row in CATALOGUE)]},
    )
    assert main(["refresh", "--input", input_dir, "--warehouse", warehouse]) == 0
    assert main(["publish", "--prefix", "shop", "--warehouse", warehouse]) == 0
    assert (
        main(
            [
                "update",
                "--changes",
                f"{folder}/listing_changes.parquet",
                "--warehouse",
                warehouse,
            ]
        )
        == 0
    )

    missing_dir = str(tmp_path / "no data")
    assert (
        QUERIES["executive_kpis"](spark, missing_dir, warehouse).first().total_potential
        == 75
    )
    top_items_df = QUERIES["top_items_per_outlet"](spark, missing_dir, warehouse)
    assert collect_sorted_tuples(top_items_df, "weighted_revenue_potential") == [
        (5,),
        (70,),
    ]
    join_sql = """
        SELECT f.item_mrp, s.item_mrp AS was FROM shop_marts.fact_sales f JOIN shop_staging.stg_sales s USING (item_id)
    """
    assert collect_sorted_tuples(spark.sql(join_sql)) == [(50, 50), (700, 100)]

    spark.sql("DROP DATABASE shop_marts CASCADE")
    new_session = spark.newSession()
    marts = open_store(new_session, warehouse, "marts")
    version = marts.snapshot().version
    publish_views(marts, "shop")
    assert (
        new_session.table("shop_marts.fact_sales").count(),
        marts.snapshot().version,
    ) == (2, version)


def test_dashboard_refresh_and_model_tests_preserve_merged_changes(
    spark, folder, warehouse
):
    QUERIES["incremental_fact_merge"](spark, folder, warehouse)
    marts = open_store(spark, warehouse, "marts")
    version = marts.snapshot().version
    refreshed = collect_by_key(
        QUERIES["dashboard_refresh"](spark, folder, warehouse), "dataset"
    )
    assert refreshed["executive_kpis"]["potential_total"] == 75
    assert (
        QUERIES["model_tests"](spark, folder, warehouse).where("passed").count() == 52
    )
    assert (marts.snapshot().version, marts.read(merge.QUARANTINE_TABLE).count()) == (
        version,
        1,
    )


@pytest.mark.parametrize("rebuilt", ["fact_sales", "dim_product"])
def test_facts_and_dimensions_stay_consistent_after_either_is_rebuilt(
    spark, tmp_path, folder, warehouse, rebuilt
):
    QUERIES["build_marts"](spark, folder, warehouse, as_of_year=2030)
    new_data_dir = write_tables(
        tmp_path / "later", raw_sales=[listing(item_mrp=9.0), listing("I3")]
    )
    QUERIES[rebuilt](spark, new_data_dir, warehouse)
    marts = open_store(spark, warehouse, "marts")
    for table in ("fact_sales", "dim_product"):
        assert collect_sorted_tuples(marts.read(table), "item_id", "price_tier") == [
            ("I1", "Budget"),
            ("I3", "Mid-Range"),
        ]
    assert collect_sorted_tuples(marts.read("dim_outlet"), "outlet_age_years") == [
        (30,)
    ]


def test_interrupted_update_retries_idempotently_and_preserves_quarantine(
    spark, folder, warehouse, stopped
):
    stages_df = QUERIES["incremental_refresh_run"](
        spark, folder, warehouse, cut_off=START_TIME + timedelta(minutes=5)
    )
    assert collect_sorted_tuples(
        stages_df.where("price_tier = 'Mid-Range'"),
        "stage",
        "changed_facts",
        "revenue_potential",
    ) == [
        ("built", 0, 10.0),
        ("first_update", 1, 70.0),
        ("second_update", 1, 70.0),
    ]
    batch_df = make_input_df(
        spark,
        [
            make_change(3, -5, item_mrp=1.0),
            make_change(4, 20, "I2", change_type="delete"),
            make_change(5, 20, outlet="unknown"),
        ],
        "listing_changes",
    )
    with stopped(after_versions=1):
        upkeep.update_warehouse(batch_df, warehouse)
    assert upkeep.update_warehouse(batch_df, warehouse).passed
    assert collect_sorted_tuples(upkeep.served_tiers(spark, warehouse)) == [
        ("Mid-Range", 1, 1, 1, 70.0, 700.0, 1)
    ]
    assert collect_sorted_tuples(
        open_store(spark, warehouse, "marts").read(merge.QUARANTINE_TABLE), "change_id"
    ) == [(2,), (5,)]
    assert open_store(spark, warehouse, "reports").read("test_report").count() == 52


def test_published_views_expose_only_latest_complete_build(
    spark, tmp_path, warehouse, stopped
):
    lines = make_numbered_lines(
        {
            "a.csv": [
                HEADER,
                csv_line("I9", item_mrp="NA"),
                csv_line("I9", item_mrp="NA"),
                csv_line("NA"),
            ]
        }
    )
    folder = write_tables(tmp_path / "data", raw_sales=CATALOGUE, catalog_lines=lines)
    data_dictionary_df = QUERIES["publish_sql_marts"](
        spark, folder, warehouse, prefix="site"
    )
    assert data_dictionary_df.where("description <> ''").count() == 76
    price_columns_df = data_dictionary_df.where(
        "column_name = 'item_mrp' AND data_type = 'decimal(12,2)'"
    )
    assert collect_sorted_tuples(
        price_columns_df,
        "build_no",
        "table_name",
        "position",
        "row_count",
        "filled_rows",
    ) == [
        (1, "site_marts.dim_product", 6, 2, 2),
        (1, "site_marts.fact_sales", 8, 2, 2),
        (1, "site_staging.stg_sales", 7, 2, 2),
        (2, "site_marts.dim_product", 6, 2, 1),
        (2, "site_marts.fact_sales", 8, 1, 0),
        (2, "site_staging.stg_sales", 7, 3, 1),
    ]
    with stopped():
        QUERIES["build_marts"](spark, folder, warehouse)
    assert [spark.table(name).count() for name in get_view_names("site").values()] == [
        3,
        2,
        1,
        1,
    ]


def test_weight_imputation_outputs_do_not_overwrite_each_other(
    spark, tmp_path, warehouse
):
    folder = write_tables(
        tmp_path / "data", raw_sales=CATALOGUE, sales_history=[listing("sold")]
    )
    for name in ("impute_weight_median", "approx_weight_imputation"):
        QUERIES[name](spark, folder, warehouse)
    imputed = open_store(spark, warehouse, "imputed").snapshot()
    assert {table: imputed.read(table).count() for table in imputed.tables} == {
        "sales_history_item_weight_filled": 1,
        "raw_sales_item_weight_filled": 2,
    }


def test_small_merge_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, warehouse, scanned_folders
):
    rows = [
        listing(f"I{item}", f"O{outlet}") for item in range(20) for outlet in range(20)
    ]
    QUERIES["build_marts"](
        spark, write_tables(tmp_path / "data", raw_sales=rows), warehouse
    )
    marts = open_store(spark, warehouse, "marts")
    folders_before = set(marts.snapshot().folders("fact_sales"))
    outlet_files_df = (
        marts.read("fact_sales")
        .where("outlet_id = 'O1'")
        .select("_metadata.file_path")
        .distinct()
    )
    assert len(folders_before) == 16 and outlet_files_df.count() == 4

    scanned_folders.clear()
    merged_df = merge.merge_into_facts(
        make_input_df(spark, CHANGES, "listing_changes"), marts
    )
    *merge_scans, _ = scanned_folders
    replaced_folders = folders_before - set(marts.snapshot().folders("fact_sales"))
    assert (
        len(replaced_folders) == 1
        and folders_before & set().union(*merge_scans) == replaced_folders
    )
    assert merged_df.selectExpr("count(*)", "sum(item_mrp)").first() == (
        400,
        Decimal(40_600),
    )
