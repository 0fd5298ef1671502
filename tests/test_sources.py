from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfline.catalogue import CATALOGUE_SCHEMA, CATALOGUE_COLUMNS
from shelfline.operators.joins import split_by_bloom_filter
from shelfline.session import run_parallel_or_raise
from shelfline.sources.buckets import Buckets
from shelfline.sources.compaction import compact_tables
from shelfline.sources.scratch import (
    materialize,
    materialize_and_measure,
    run_with_scratch_cleanup,
    scratch_scope,
    get_scratch_root,
)
from shelfline.sources.store import Store
from shelfline.sources.tables import SchemaError, conform_to_schema, require_schema
from tests.helpers import make_input_df, listing, collect_records, collect_sorted_tuples

BUCKETS = Buckets("id", "outlet", count=16)


def listed(spark, start, end):
    return spark.range(start, end).selectExpr("id", "id div 10 AS outlet")


def ids(rows):
    return sorted(row.id for row in rows.collect())


def first_input_file(rows):
    return Path(urlparse(rows.inputFiles()[0]).path)


def test_conform_to_schema_ignores_column_case_and_order(spark):
    df = make_input_df(spark, [listing()]).selectExpr(
        "1 AS extra", *(f"{c} AS {c.title()}" for c in CATALOGUE_COLUMNS[::-1])
    )
    assert collect_records(conform_to_schema(df, CATALOGUE_SCHEMA, "t")) == [listing()]


def test_schema_errors_report_missing_ambiguous_and_mistyped_columns(spark):
    df = make_input_df(spark, [])
    with pytest.raises(SchemaError, match="lacks the columns item_mrp, outlet_size"):
        conform_to_schema(df.drop("item_mrp", "outlet_size"), CATALOGUE_SCHEMA, "t")
    with pytest.raises(SchemaError, match="differ only in case"):
        conform_to_schema(df.selectExpr("*", "1 AS ITEM_MRP"), CATALOGUE_SCHEMA, "t")
    with pytest.raises(SchemaError, match="item_weight is absent.*item_mrp is string"):
        require_schema(
            df.drop("item_weight", "item_mrp").selectExpr("*", "'1' AS item_mrp"),
            CATALOGUE_SCHEMA,
            "t",
        )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    df, metrics = materialize_and_measure(spark.range(5), total="sum(id)")
    assert (ids(df), metrics) == ([0, 1, 2, 3, 4], {"total": 10})
    assert first_input_file(df).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_scope_removes_only_its_own_tables_across_threads(spark):
    outer_file = first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_files = run_parallel_or_raise(
            spark,
            dict.fromkeys("ab", lambda: first_input_file(materialize(spark.range(1)))),
        )
        assert all(file.exists() for file in scoped_files.values())
    assert outer_file.exists() and not any(
        file.exists() for file in scoped_files.values()
    )


def test_scratch_cleanup_keeps_result_and_removes_intermediate_tables(spark):
    intermediate_files = []
    result_df = run_with_scratch_cleanup(
        lambda: intermediate_files.append(
            first_input_file(intermediate_df := materialize(spark.range(3)))
        )
        or intermediate_df
    )
    assert ids(result_df) == [0, 1, 2] and not intermediate_files[0].exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_earlier_versions_stay_readable(spark, store):
    store.publish("t", spark.range(2))
    store.publish("t", spark.range(5, 6))
    assert (ids(store.snapshot(1).read("t")), ids(store.read("t"))) == ([0, 1], [5])


def test_reading_missing_table_raises_without_fallback_schema(store):
    assert store.read("t", if_absent="id bigint").count() == 0
    with pytest.raises(LookupError):
        store.read("t")


def test_failed_update_leaves_all_tables_unchanged(spark, store):
    store.publish("t", spark.range(2))
    with pytest.raises(Exception, match="lost"), store.update() as txn:
        txn.replace("t", spark.range(9))
        txn.append(
            "u", spark.range(3).selectExpr("IF(id < 2, id, raise_error('lost')) AS id")
        )
    assert ids(store.read("t")) == [0, 1] and "u" not in store.snapshot()


def test_concurrent_write_rejects_stale_commit(spark, store):
    with pytest.raises(FileExistsError), store.update() as stale_txn:
        stale_txn.replace("t", spark.range(1))
        store.publish("t", spark.range(7, 8))
    assert ids(store.read("t")) == [7]


def test_append_routed_writes_to_target_tables_and_allows_empty_targets(spark, store):
    df = spark.range(4).selectExpr(
        "id", "-id AS negated", "IF(id < 3, 'low', 'high') AS target"
    )
    for _ in range(2):
        with store.update() as txn:
            txn.append_routed(
                df,
                "target",
                {"low": ["id"], "high": ["negated", "id"], "unused": ["id"]},
            )
    assert ids(store.read("low")) == [0, 0, 1, 1, 2, 2]
    assert collect_sorted_tuples(store.read("high")) == [(-3, 3), (-3, 3)]
    assert ids(store.read("unused")) == []


def test_replace_matching_buckets_existing_rows_then_rewrites_only_affected_buckets(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "a folder+%20é"))
    store.publish("t", listed(spark, 0, 200))
    with store.update() as txn:
        txn.replace_matching(
            "t",
            listed(spark, 3, 6),
            listed(spark, 4, 5).selectExpr("*", "'new' AS note"),
            BUCKETS,
        )
    folders_before = set(store.snapshot().folders("t"))
    with store.update() as txn:
        txn.replace_matching(
            "t", listed(spark, 19, 20).select("outlet"), listed(spark, 19, 20), BUCKETS
        )
    assert (
        len(folders_before) == 16
        and len(folders_before - set(store.snapshot().folders("t"))) == 4
    )
    replaced_or_deleted_ids = {3, 4, 5, *range(10, 19)}
    assert set(collect_sorted_tuples(store.read("t"), "id", "note")) == {
        (4, "new"),
        *((id, None) for id in set(range(200)) - replaced_or_deleted_ids),
    }
    assert ids(store.snapshot().read_matching("t", listed(spark, 2, 5))) == [2, 4]


def test_replace_matching_avoids_shuffling_most_rows_of_large_files(
    either_session, tmp_path, monkeypatch
):
    store = Store(either_session, str(tmp_path))
    buckets = Buckets("id", "outlet", count=2)
    with store.update() as txn:
        txn.replace(
            "t",
            listed(either_session, 0, 50_000).selectExpr(
                "*", "sha2(string(id), 512) AS code"
            ),
            buckets,
        )
    shuffled_counts = []
    original_gather = Buckets.gather
    monkeypatch.setattr(
        Buckets,
        "gather",
        lambda self, rows: shuffled_counts.append(rows.count())
        or original_gather(self, rows),
    )
    with store.update() as txn:
        replacement_df = listed(either_session, 0, 10).selectExpr("*", "'new' AS note")
        txn.replace_matching(
            "t", listed(either_session, 0, 1000), replacement_df, buckets
        )
    assert 10 <= sum(shuffled_counts) < 5000
    assert ids(store.read("t").select("id")) == [*range(10), *range(1000, 50_000)]
    assert store.read("t").selectExpr("count(code)", "count(note)").first() == (
        49_000,
        10,
    )
    assert ids(
        store.snapshot().read_matching("t", listed(either_session, 1000, 1002))
    ) == [1000, 1001]


@pytest.mark.parametrize("count", [0, 300])
def test_bloom_filter_split_preserves_all_rows_without_false_negatives(spark, count):
    df = spark.range(2000).selectExpr("id", "nullif(id, 1999) AS key")
    candidate_ids, unmatched_ids = map(
        ids, split_by_bloom_filter(df, spark.range(count).selectExpr("int(id) AS key"))
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert (
        candidate_ids[:count] == list(range(count))
        and len(candidate_ids) <= 1.5 * count
    )


def test_append_fills_missing_columns_with_null(spark, store):
    with store.update() as txn:
        txn.append("t", spark.range(1).selectExpr("id", "'first' AS note"))
        txn.append("t", spark.range(1, 2))
    assert collect_sorted_tuples(store.read("t")) == [(0, "first"), (1, None)]


def test_compaction_preserves_rows_and_buckets_without_reusing_old_folders(
    spark, store, stopped
):
    with store.update() as txn:
        txn.append_routed(
            spark.range(4).selectExpr("id", "'u' AS to"), "to", {"u": ["id"]}
        )
        txn.replace("t", listed(spark, 0, 40), BUCKETS)
        txn.append("t", listed(spark, 40, 50))
    before = store.snapshot()
    with stopped(), store.update() as txn:
        compact_tables(txn, ["t", "u"])
    assert store.snapshot().tables == before.tables
    with store.update() as txn:
        compact_tables(txn, ["t", "u"])
    after = store.snapshot()
    for table, count in (("t", 50), ("u", 4)):
        assert ids(after.read(table)) == ids(before.read(table)) == list(range(count))
        assert after.buckets(table) == before.buckets(table)
        assert not set(after.folders(table)) & set(before.folders(table))
    assert ids(after.read_matching("t", listed(spark, 39, 42))) == [39, 40, 41]


def test_compaction_merges_appended_files_and_preserves_rows(spark, store):
    with store.update() as txn:
        for start in (0, 10, 20):
            txn.append("t", spark.range(start, start + 10, numPartitions=3))
        compact_tables(txn, ["t"])
    assert ids(store.read("t")) == list(range(30))
    assert len(store.read("t").inputFiles()) == 1
