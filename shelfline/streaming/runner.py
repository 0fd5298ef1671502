"""Helpers for reading file streams and committing each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfline.catalogue import LISTING_CHANGES_SCHEMA
from shelfline.sources.compaction import compact_tables
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import Draft, Store

# By default, Spark skips files more than a week older than the newest file it has seen.
NO_AGE_LIMIT = "36500d"


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings. Without an `interval` (e.g. '1 minute'), the stream processes available data and stops.

    `files_per_batch` caps the micro-batch size, which limits reprocessing after an interruption. If `compact_every`
    is set to N, append tables are fully rewritten every N batches, at a cost proportional to their size.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    compact_every: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFileAge=NO_AGE_LIMIT, maxFilesPerTrigger=self.files_per_batch
        )


def read_changes(spark: SparkSession, path: str, trigger_config: Pace) -> DataFrame:
    """Read a stream of change events from a Parquet file or a directory of incoming Parquet files."""
    parent_dir, _, basename = str(path).rstrip("/").rpartition("/")
    # A streaming source cannot be a single file, so use a glob that matches only that name.
    return (
        trigger_config.reader(spark)
        .schema(LISTING_CHANGES_SCHEMA)
        .parquet(f"{parent_dir or '.'}/{{{basename}}}")
    )


def start_updates(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Draft], object],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a streaming query that commits one store version per micro-batch.

    Spark may replay the last batch after a restart, so batches that are already committed are skipped.
    The checkpoint is kept inside the store directory so that the two always move together.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().notes.get("batch_id", -1):
            return
        with scratch_scope(), store.update() as draft:
            process_batch(batch_df, draft)
            draft.notes["batch_id"] = batch_id
            if (
                trigger_config.compact_every
                and (batch_id + 1) % trigger_config.compact_every == 0
            ):
                tables_to_compact = [
                    name
                    for name in draft.tables
                    if len(draft.folders(name)) > 1 and not draft.buckets(name)
                ]
                compact_tables(draft, tables_to_compact)

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.path}/_checkpoint"
    )
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).start()
