"""Test that streaming results are unaffected by micro-batch boundaries, out-of-order input and restarts."""

from pathlib import Path

import pytest
from shelfline.plans.loading.ingest import RAW_TABLE, REJECTED_TABLE, load_log
from shelfline.sources.buckets import parse_folder_bucket
from shelfline.sources.files import Folder
from shelfline.sources.store import Store
from shelfline.sources.tables import read_table
from shelfline.sql_statements import statement
from shelfline.streaming import changes, queries
from shelfline.streaming.deliveries import start_file_ingest
from shelfline.streaming.runner import Pace, read_changes
from tests.helpers import (
    HEADER,
    make_change,
    csv_line,
    listing,
    collect_sorted_tuples,
    write_files,
    write_parquet,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1, compact_every=2)
JOBS = {
    "stream_clean_changes": (changes.start_cleaning, changes.CLEAN_CHANGES_TABLE),
    "stream_tier_potential": (changes.start_tier_totals, changes.TIER_TOTALS_TABLE),
    "stream_quality_monitor": (
        changes.start_quality_monitor,
        changes.DAILY_QUALITY_TABLE,
    ),
    "stream_tier_crossings": (changes.start_crossing_alerts, changes.CROSSINGS_TABLE),
}


def stop_before_checkpoint_commit(run_stream):
    """Fail a stream after a batch is published but before Spark commits its checkpoint, forcing a replay."""
    publish = Folder.create_text

    def publish_and_fail(*args):
        publish(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", publish_and_fail)
        run_stream()


def test_out_of_order_change_corrects_alerts(strained, tmp_path):
    store = Store(strained, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"

    def process_and_get_alerts(*events):
        write_parquet(
            input_dir / f"{events[0]['change_id']}.parquet", "listing_changes", events
        )
        changes.start_crossing_alerts(
            read_changes(strained, str(input_dir), Pace()), store
        ).awaitTermination()
        return collect_sorted_tuples(
            store.read(changes.CROSSINGS_TABLE), "change_id", "old_tier", "new_tier"
        )

    assert process_and_get_alerts(
        make_change(1, 0, item_mrp=10.0), make_change(2, 10, item_mrp=200.0)
    ) == [(2, "Budget", "Premium")]
    late_event = make_change(4, 7, delay=24 * 60 + 1, item_mrp=100.0)
    assert process_and_get_alerts(
        make_change(3, 5, delay=600, item_mrp=150.0), late_event
    ) == [(3, "Budget", "Premium")]
    assert collect_sorted_tuples(
        store.read(changes.LATE_CHANGES_TABLE), "change_id"
    ) == [(4,)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "stream_tier_potential",
            [("Tier 1", "Mid-Range", 396, 3960), ("Tier 1", "Premium", 3, 60)],
        ),
        (
            "stream_tier_crossings",
            [(1001, "I1", "O1"), (1002, "I2", "O2"), (1003, "I3", "O3")],
        ),
    ],
)
def test_small_batch_reads_only_affected_state_bucket(
    spark, tmp_path, store, scanned_folders, name, expected
):
    def process_and_get_scanned_buckets(*events):
        write_parquet(
            tmp_path / "inbox" / f"{events[0]['change_id']}.parquet",
            "listing_changes",
            events,
        )
        scanned_folders.clear()
        start_stream(
            read_changes(spark, str(tmp_path / "inbox"), Pace()), store
        ).awaitTermination()
        return {
            parse_folder_bucket(folder)
            for folders in scanned_folders
            for folder in folders
        } - {None}

    start_stream, table = JOBS[name]
    process_and_get_scanned_buckets(
        *(make_change(n, 0, f"I{n // 20}", f"O{n % 20}") for n in range(400))
    )
    assert (
        len(
            process_and_get_scanned_buckets(
                make_change(1000, 1, "I0", "O0", change_type="delete")
            )
        )
        == 1
    )
    for n in (1, 2, 3):
        assert (
            len(
                process_and_get_scanned_buckets(
                    make_change(1000 + n, n, f"I{n}", f"O{n}", item_mrp=200.0)
                )
            )
            == 1
        )
    assert [
        row[: len(expected[0])] for row in collect_sorted_tuples(store.read(table))
    ] == expected


@pytest.mark.parametrize("name", JOBS)
def test_stream_without_input_files_returns_empty_table_with_same_schema(
    spark, tmp_path, name
):
    write_parquet(tmp_path / "raw_sales.parquet", "raw_sales", [listing()])
    (tmp_path / "listing_changes.parquet").mkdir()
    result_df = getattr(queries, name)(spark, str(tmp_path))
    write_parquet(
        tmp_path / "listing_changes.parquet" / "1.parquet",
        "listing_changes",
        [make_change(1, 0)],
    )
    assert (result_df.count(), result_df.dtypes) == (
        0,
        getattr(queries, name)(spark, str(tmp_path)).dtypes,
    )


def test_file_ingest_loads_exactly_once_and_cleans_up_scratch(
    spark, tmp_path, store, stopped
):
    def run_ingest():
        start_file_ingest(input_dir, store, ONE_FILE_PER_BATCH).awaitTermination()

    scratch_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    # The truncated line is synthetic test data.
    input_dir = write_files(
        tmp_path / "inbox", {"a.csv": [HEADER, csv_line(), csv_line(), "I1,5.0,Low"]}
    )
    stop_before_checkpoint_commit(run_ingest)
    write_files(
        tmp_path / "inbox",
        {"b.csv": [HEADER, csv_line(item_mrp="NA")], "c.csv": [HEADER]},
    )
    with stopped():
        run_ingest()
    run_ingest()
    run_ingest()
    assert collect_sorted_tuples(load_log(store)) == [
        ("a.csv", 3, 2, 1, 200.0, "partial"),
        ("b.csv", 1, 1, 0, None, "complete"),
    ]
    assert collect_sorted_tuples(store.read(RAW_TABLE), "file_name", "item_mrp") == [
        ("a.csv", 100),
        ("a.csv", 100),
        ("b.csv", None),
    ]
    assert collect_sorted_tuples(
        store.read(REJECTED_TABLE), "file_name", "line_no"
    ) == [("a.csv", 4)]
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == scratch_before
