"""Build and publish the star schema."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import AS_OF_YEAR, CATALOGUE_SCHEMA
from shelfline.functions.sql import literal, aliased_columns
from shelfline.operators.joins import broadcast_materialised_if_small
from shelfline.operators.rows import union_all
from shelfline.plans.cleaning.gate import CLEAN_TABLE
from shelfline.plans.cleaning.repairs import Cleaner
from shelfline.plans.marts import models
from shelfline.plans.marts.descriptions import with_column_comments
from shelfline.plans.marts.models import MART_TABLES, STAGING_VIEW
from shelfline.plans.marts.names import get_clean_snapshot, updating_marts
from shelfline.session import run_parallel_and_wait
from shelfline.sources.buckets import Buckets
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import Snapshot, Store, open_store
from shelfline.sources.tables import read_table, require_schema


class ModelBuildError(Exception):
    """Raised when models fail to build. Downstream models are skipped and nothing is published."""

    def __init__(self, failed: Mapping[str, BaseException], skipped: Sequence[str]):
        super().__init__(f"failed: {', '.join(failed)}; skipped: {', '.join(skipped)}")
        self.failed = dict(failed)
        self.skipped = list(skipped)


def register_staging_view(
    clean_df: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Validate the schema of `clean_df` and register the staging view over it in its session."""
    require_schema(clean_df, CATALOGUE_SCHEMA, "the clean table")
    staged_df = with_column_comments(models.stg_sales(clean_df, as_of_year))
    staged_df.createOrReplaceTempView(STAGING_VIEW)
    return staged_df


def build_marts(
    clean_df: DataFrame,
    store: Store,
    as_of_year: int = AS_OF_YEAR,
    cleaner: Cleaner | None = None,
    keep_clean: bool = False,
) -> dict[str, DataFrame]:
    """Write both dimensions, then the fact table, and publish all three as one version.

    Passing the `cleaner` that produced `clean_df` enables incremental merges: its fill values are stored with the
    marts, the fact table is bucketed, and the merge history is reset. With `keep_clean`, the clean table is stored
    too. Returns the staging view and the stored marts, keyed by name.
    """
    with updating_marts(store, from_scratch=True) as draft:
        draft.notes["as_of_year"] = as_of_year
        row_count = None
        if keep_clean:
            clean_df, metrics = draft.replace_and_measure(
                CLEAN_TABLE, clean_df, row_count="count(*)"
            )
            row_count = metrics["row_count"]
        staged_df = register_staging_view(clean_df, as_of_year)
        imputation_tables = cleaner.tables if cleaner else {}
        futures = run_parallel_and_wait(
            store.spark,
            {
                "dim_product": lambda: draft.replace(
                    "dim_product", with_column_comments(models.dim_product(staged_df))
                ),
                "dim_outlet": lambda: broadcast_materialised_if_small(
                    draft.replace(
                        "dim_outlet", with_column_comments(models.dim_outlet(staged_df))
                    ).select("outlet_id", *models.OUTLET_LOOKUP_COLUMNS)
                ),
                **{
                    name: partial(draft.replace, name, df)
                    for name, df in imputation_tables.items()
                },
            },
        )
        failed = {
            name: future.exception()
            for name, future in futures.items()
            if future.exception()
        }
        if failed:
            raise ModelBuildError(failed, skipped=["fact_sales"]) from next(
                iter(failed.values())
            )
        buckets = cleaner and Buckets.by(store.spark, models.FACT_GRAIN).as_grid()
        products = futures["dim_product"].result()
        outlets = futures["dim_outlet"].result()
        facts = models.fact_sales(staged_df, products, outlets, buckets, row_count)
        draft.replace("fact_sales", with_column_comments(facts), buckets, dealt=True)
    return {
        STAGING_VIEW: staged_df,
        **{table: draft.read(table) for table in MART_TABLES},
    }


def build_from_raw(
    raw_df: DataFrame, store: Store, as_of_year: int = AS_OF_YEAR
) -> dict[str, DataFrame]:
    """Clean a catalogue with no quality gate and build the marts, storing the clean table and fill values too."""
    with scratch_scope():
        cleaner = Cleaner.learn(raw_df)
        return build_marts(
            cleaner.clean(raw_df), store, as_of_year, cleaner, keep_clean=True
        )


def build_from_clean_table(
    store: Store, as_of_year: int = AS_OF_YEAR
) -> dict[str, DataFrame]:
    """Build the marts from the warehouse's published clean table, storing its fill values with them."""
    clean_snapshot = store.beside("clean").snapshot()
    return build_marts(
        clean_snapshot.read(CLEAN_TABLE),
        store,
        as_of_year,
        Cleaner.read(clean_snapshot),
    )


def get_marts_snapshot(spark: SparkSession, warehouse: str | None) -> Snapshot | None:
    """Return the current marts snapshot, or None if there is no warehouse or the marts have not been built."""
    snapshot = warehouse and open_store(spark, warehouse, "marts").snapshot()
    return (
        snapshot
        if snapshot and all(table in snapshot for table in MART_TABLES)
        else None
    )


def get_or_build_marts(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> Store:
    """Return the marts store, building the marts from the catalogue in `data_dir` if they do not exist yet."""
    store = open_store(spark, warehouse, "marts")
    if not get_marts_snapshot(spark, warehouse):
        build_from_raw(read_table(spark, data_dir, "raw_sales"), store)
    return store


def read_stored_models(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Re-register the staging view and return the four models of a built warehouse, keyed by name."""
    snapshot = open_store(spark, warehouse, "marts").snapshot()
    staged_df = register_staging_view(
        get_clean_snapshot(snapshot).read(CLEAN_TABLE),
        snapshot.notes.get("as_of_year", AS_OF_YEAR),
    )
    return {
        STAGING_VIEW: staged_df,
        **{table: snapshot.read(table) for table in MART_TABLES},
    }


def build_report(built_models: Mapping[str, DataFrame]) -> DataFrame:
    """Report each model's materialization, its row, item and outlet counts, and its price total."""
    return union_all([_summarize_model(name, df) for name, df in built_models.items()])


def _summarize_model(name: str, df: DataFrame) -> DataFrame:
    def aggregate_or_null(template: str, column: str) -> str:
        return template.format(column) if column in df.columns else "NULL"

    is_view = name == STAGING_VIEW
    return df.agg(
        *aliased_columns(
            model=literal(name),
            layer=literal("staging" if is_view else "marts"),
            materialized=literal("view" if is_view else "table"),
            row_count="count(*)",
            item_count=f"bigint({aggregate_or_null('count(DISTINCT {})', 'item_id')})",
            outlet_count=f"bigint({aggregate_or_null('count(DISTINCT {})', 'outlet_id')})",
            mrp_total=f"cast({aggregate_or_null('sum({})', 'item_mrp')} AS decimal(38, 2))",
        )
    )
