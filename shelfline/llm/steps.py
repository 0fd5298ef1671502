"""Shared helpers for the operators: vectorised Arrow batch processing, checkpointing and salted skew joins."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil, log
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import shelfline
from shelfline.functions.sql import with_columns, key_hash, literals, partition_by
from shelfline.llm.arrays import bounded_slices, lengths_to_offsets
from shelfline.llm.texts import Texts
from shelfline.session import get_shuffle_partitions
from shelfline.sources.files import Folder
from shelfline.sources.scratch import (
    materialize,
    materialize_and_measure,
    create_scratch_folder,
)

# Keys for joining results back to their source document.
DOCUMENT_KEY_COLUMNS = ["doc_key", "text_key"]
NULL_ID_SENTINEL = 2**63 - 1
# Bytes of text per vectorised call. Working memory is a few dozen times the larger of this and the longest text.
SLICE_BYTES = 2**20
# Bytes per Arrow batch sent to Python. Both sides keep off-heap buffers of several times this size.
BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Target number of rows in each salt bucket of a hot key.
ROWS_PER_SALT_BUCKET = 256

# A checkpoint survives executor loss, so its upstream shuffle files can be deleted immediately.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_DOCUMENT_KEY_EXPRS = (
    f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}) AS doc_key",
    "hash(coalesce(text, '')) AS text_key",
)

_contexts_with_library: WeakSet[SparkContext] = WeakSet()

Columns = Mapping[str, Any]


def select_keyed_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select doc_id, the non-null `DOCUMENT_KEY_COLUMNS`, the text as non-null bytes, and any extra expressions."""
    return docs.selectExpr(
        "doc_id",
        *_DOCUMENT_KEY_EXPRS,
        "binary(coalesce(text, '')) AS text",
        *extra_exprs,
    )


def pack_keyed_rows(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `DOCUMENT_KEY_COLUMNS` and extra expressions, nesting the input in a `row` struct to avoid name clashes."""
    return docs.selectExpr(*_DOCUMENT_KEY_EXPRS, *extra_exprs, "struct(*) AS row")


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. A subsequent join on the same keys needs no further shuffle."""
    row_number_expr = f"row_number() OVER ({partition_by(keys)} ORDER BY {keys[0]})"
    return with_columns(rows, copy=row_number_expr).where("copy = 1").drop("copy")


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It yields arrays keyed by column name, which are cast to `schema`."""
    _prepare_session(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch, Texts], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batch slices bounded by the byte size of their `text` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in _text_slices(batch["text"]):
                yield func(batch[row_slice], Texts.of(batch["text"][row_slice]))

    return map_partitions(rows, process_slices, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[Texts], pa.Array], return_type: str
) -> Callable[[str], Column]:
    """Wrap `func` in an Arrow UDF that returns one value of the SQL type `return_type` per text."""
    _prepare_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def per_text(column: pa.Array) -> pa.Array:
        chunks = [
            func(Texts.of(column[row_slice])).cast(arrow_type)
            for row_slice in _text_slices(column)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(per_text, spark_type)


def take_columns(
    batch: pa.RecordBatch, names: Sequence[str], rows: Any
) -> dict[str, pa.Array]:
    """Return the named columns of the batch at the given row indices."""
    return {name: batch[name].take(rows) for name in names}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint folder and clean up its upstream shuffle files."""
    with _checkpoint_conf(rows.sparkSession):
        return materialize(rows)


def checkpoint_and_measure(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint`, but also return whole-table aggregates."""
    with _checkpoint_conf(rows.sparkSession):
        return materialize_and_measure(rows, **metrics)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, to a lookup table with few rows per key.

    The hottest keys are salted with a hash of `spread_by`. Their number is capped at the shuffle partition count, so
    their hashes fit in the query plan and any key beyond the cap has less than one partition's share of the rows.
    Finding them takes an extra scan of `rows`, unless `counts` provides each key's `count`.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    key_expr = key_hash(keys)
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys_df = counts.where(f"count > {ROWS_PER_SALT_BUCKET}").selectExpr(
        key_expr, "count"
    )
    hashes_by_bucket_count = defaultdict(list)
    for hashed_key, count in hot_keys_df.orderBy(F.desc("count")).take(n_partitions):
        # Round bucket counts up to powers of four to limit the number of IN lists checked per key.
        hashes_by_bucket_count[
            min(4 ** ceil(log(count / ROWS_PER_SALT_BUCKET, 4)), n_partitions)
        ].append(hashed_key)
    cases = [
        f"IF({key_expr} IN ({literals(hashes)}), {n_buckets}, NULL)"
        for n_buckets, hashes in hashes_by_bucket_count.items()
    ]
    n_buckets_expr = f"coalesce({', '.join([*cases, '1'])})"
    salted_df = with_columns(rows, _lane=f"pmod(hash({spread_by}), {n_buckets_expr})")
    return salted_df.join(
        with_columns(lookup_df, _lane=f"explode(sequence(0, {n_buckets_expr} - 1))"),
        [*keys, "_lane"],
        how,
    ).drop("_lane")


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file so that executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(shelfline.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    zip_name = f"{folder.rpartition('/')[2]}.zip"
    Folder(spark, folder).create_file(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{zip_name}")
    _contexts_with_library.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and set the Arrow batch size, unless the user has already set it.

    The setting is not restored afterwards because DataFrames are evaluated lazily.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _text_slices(column: pa.Array) -> Iterator[slice]:
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy()),
        SLICE_BYTES,
    )


@contextmanager
def _checkpoint_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _CHECKPOINT_CONF}
    try:
        for name, value in _CHECKPOINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
