"""Versioned stores of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write goes to a
new folder, and a small version pointer, written last, lists each table's current folders. A job that
fails before committing has no effect on readers. Nothing is ever deleted, so earlier versions remain
readable. A store supports only one writer at a time.

Tables that are updated by key are partitioned into buckets, and an update rewrites only the affected buckets.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from shelfline.functions.sql import aliased_columns
from shelfline.operators.joins import split_by_bloom_filter
from shelfline.session import run_parallel_or_raise
from shelfline.sources.buckets import BUCKET_COLUMN, Buckets, parse_folder_bucket
from shelfline.sources.files import Folder
from shelfline.sources.scratch import create_scratch_folder
from shelfline.sources.tables import create_small_df

VERSION_POINTER_DIR = "_versions"
# Hexadecimal keys make up most of a fact table's size, and the default codec cannot compress them.
COMPRESSION = "zstd"
_WRITE_OPTIONS = {
    "compression": COMPRESSION,
    # Higher levels match coincidental repeats in these keys and produce larger files.
    "parquet.compression.codec.zstd.level": 2,
    # A large chain's outlet keys exceed the default dictionary page size, which forces a fallback to plain encoding.
    "parquet.dictionary.page.size": 8 * 2**20,
    # The v2 delta encodings store a key only once when it repeats in consecutive rows.
    "parquet.writer.version": "v2",
}
# Updates compact files below this size, so that repeated updates do not accumulate small files.
LARGE_FILE_BYTES = 2**20


class Snapshot:
    """The tables of a store as of one version. `notes` holds small metadata values committed with them."""

    def __init__(
        self,
        store: "Store",
        version: int,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table. A missing table raises LookupError, or reads as empty if `if_absent` provides a schema."""
        if table in self:
            return self._scan(self.folders(table), self._schema(table))
        if if_absent is None:
            raise LookupError(f"{self.store.path} has no table {table}")
        return create_small_df(self.store.spark, [], if_absent)

    def read_buckets(self, table: str, bucket_ids: Collection[int]) -> DataFrame:
        """Read the given buckets of a table, plus any unbucketed rows appended by a load."""
        folders = [
            folder
            for folder in self.folders(table)
            if parse_folder_bucket(folder) in (None, *bucket_ids)
        ]
        return self._scan(folders, self._schema(table))

    def read_matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows of a bucketed table that match `keys_df` on all of its columns, pruning other buckets."""
        return self.read_buckets(table, self.buckets(table).holding(keys_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, relative to the store."""
        return self.tables[table]["paths"] if table in self else []

    def buckets(self, table: str) -> Buckets | None:
        """Return the table's bucketing scheme, or None if it is unbucketed."""
        bucket_spec = self.tables.get(table, {}).get("buckets")
        return bucket_spec and Buckets(**bucket_spec)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_small_df(self.store.spark, [], schema)
        return self.store.spark.read.schema(schema).parquet(
            *(f"{self.store.path}/{folder}" for folder in folders)
        )


class Draft(Snapshot):
    """A store's uncommitted next version. It reads its own writes; different tables may be written concurrently."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        buckets: Buckets | None = None,
        dealt: bool = False,
    ) -> DataFrame:
        """Create or overwrite the table, and return the stored rows.

        Set `dealt` to skip the shuffle when `df` is already partitioned by bucket.
        """
        return self._point_to(
            table, df.schema, [], self._write(table, df, buckets, dealt), buckets
        )

    def replace_and_measure(
        self, table: str, df: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `replace`, but also return table-level metrics observed during the write."""
        observation = Observation()
        stored_df = self.replace(
            table, df.observe(observation, *aliased_columns(**metrics))
        )
        return stored_df, observation.get

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return run_parallel_or_raise(
            self.store.spark,
            {name: partial(self.replace, name, df) for name, df in tables.items()},
        )

    def drop(self, *tables: str) -> None:
        """Drop tables from this version. Their files are retained for earlier versions."""
        for table in tables:
            self.tables.pop(table, None)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append the rows as a new folder, creating the table if needed. Return the appended rows as stored."""
        return self._point_to(
            table,
            df.schema,
            self.folders(table),
            self._write(table, df),
            self.buckets(table),
        )

    def append_routed(
        self,
        df: DataFrame,
        route_column: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Append each row to the table named in its `route_column`, in a single pass.

        `columns_by_table` maps each target table to its columns. Returns the appended rows by table.
        """
        parent_folder = uuid.uuid4().hex
        df.write.partitionBy(route_column).parquet(f"{self.store.path}/{parent_folder}")
        appended = {}
        for table, columns in columns_by_table.items():
            folder = f"{parent_folder}/{route_column}={table}"
            # Spark does not create a partition folder for a table that received no rows.
            Folder(self.store.spark, f"{self.store.path}/{folder}").create()
            schema = StructType([df.schema[name] for name in columns])
            appended[table] = self._point_to(
                table, schema, self.folders(table), [folder], self.buckets(table)
            )
        return appended

    def replace_matching(
        self,
        table: str,
        keys_df: DataFrame,
        updates_df: DataFrame,
        buckets: Buckets,
        initial_df: DataFrame | None = None,
    ) -> None:
        """Delete the rows matching `keys_df` on all of its columns and insert `updates_df`, whose keys must be in it.

        Only the buckets for those keys are read and rewritten. Unbucketed rows appended by a load are bucketed
        once, on the next update. `updates_df` may add columns. An existing table keeps its bucketing scheme, and a
        new table is seeded from `initial_df`, which avoids writing those rows twice. Most unchanged rows in large
        files are copied to the new files without a shuffle.
        """
        buckets = self.buckets(table) or buckets
        retained_folders = []
        passthrough_df = None
        affected_df = updates_df.limit(0) if initial_df is None else initial_df
        if table in self:
            bucket_by_folder = {
                folder: parse_folder_bucket(folder) for folder in self.folders(table)
            }
            affected_buckets = {None, *buckets.holding(keys_df)}
            if unbucketed_folders := [
                folder for folder, bucket in bucket_by_folder.items() if bucket is None
            ]:
                affected_buckets |= buckets.holding(
                    self._scan(unbucketed_folders, self._schema(table))
                )
            retained_folders = [
                folder
                for folder, bucket in bucket_by_folder.items()
                if bucket not in affected_buckets
            ]
            affected_df = self._scan(
                [
                    folder
                    for folder in bucket_by_folder
                    if bucket_by_folder[folder] in affected_buckets
                ],
                self._schema(table),
            )
            is_large_file = f"_metadata.file_size >= {LARGE_FILE_BYTES}"
            if (
                not unbucketed_folders
                and len(retained_folders) < len(bucket_by_folder)
                and not affected_df.where(is_large_file).isEmpty()
            ):
                candidates_df, passthrough_df = split_by_bloom_filter(
                    affected_df.where(is_large_file), keys_df
                )
                affected_df = affected_df.where(f"NOT {is_large_file}").unionByName(
                    candidates_df
                )
        unmatched_df = affected_df.join(keys_df, keys_df.columns, "left_anti").select(
            *affected_df.columns
        )
        merged_df = buckets.gather(
            unmatched_df.unionByName(updates_df, allowMissingColumns=True)
        )
        if passthrough_df is not None:
            merged_df = merged_df.unionByName(passthrough_df, allowMissingColumns=True)
        self._point_to(
            table,
            merged_df.schema,
            retained_folders,
            self._write(table, merged_df, buckets, dealt=True),
            buckets,
        )

    def redo_appends(self, table: str, num_appends: int, df: DataFrame) -> DataFrame:
        """Replace the last `num_appends` appends with `df`, and return its rows as stored."""
        retained_folders = self.folders(table)[:-num_appends]
        return self._point_to(
            table,
            df.schema,
            retained_folders,
            self._write(table, df),
            self.buckets(table),
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        buckets: Buckets | None = None,
        dealt: bool = False,
    ) -> list[str]:
        """Write the rows to a new folder, or to one per non-empty bucket, and return the relative paths."""
        folder = f"{table}/{uuid.uuid4().hex}"
        path = f"{self.store.path}/{folder}"
        if buckets is None:
            df.write.options(**_WRITE_OPTIONS).parquet(path)
            return [folder]
        bucketed_df = buckets.assign(df if dealt else buckets.gather(df))
        bucketed_df.write.options(**_WRITE_OPTIONS).partitionBy(BUCKET_COLUMN).parquet(
            path
        )
        return [
            f"{folder}/{name}"
            for name in Folder(self.store.spark, path).find(f"{BUCKET_COLUMN}=*")
        ]

    def _point_to(
        self,
        table: str,
        schema: StructType,
        retained_folders: Sequence[str],
        new_folders: Sequence[str],
        buckets: Buckets | None,
    ) -> DataFrame:
        """Point the table at these folders and return the new rows. Columns missing from a folder read as null."""
        retained_only_fields = (
            [field for field in self._schema(table) if field.name not in schema.names]
            if retained_folders
            else []
        )
        self.tables[table] = {
            "schema": StructType([*schema, *retained_only_fields]).jsonValue(),
            "paths": [*retained_folders, *new_folders],
            "buckets": buckets and asdict(buckets),
        }
        return self._scan(new_folders, schema)


class Store:
    """A versioned collection of tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._pointers = Folder(spark, f"{self.path}/{VERSION_POINTER_DIR}")

    def beside(self, name: str) -> "Store":
        """Return the sibling store `name` in the same warehouse."""
        return Store(self.spark, f"{self.path.rpartition('/')[0]}/{name}")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, by default the latest. A store with no commits has no tables."""
        pointer_file = (
            self._pointers.last_name("*.json")
            if version is None
            else _pointer_name(version)
        )
        if pointer_file is None:
            return Snapshot(self, 0, {}, {})
        pointer = json.loads(self._pointers.read_text(pointer_file))
        return Snapshot(self, pointer["version"], pointer["tables"], pointer["notes"])

    def read(self, table: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table from the latest version."""
        return self.snapshot().read(table, if_absent)

    @contextmanager
    def update(self, from_scratch: bool = False) -> Iterator[Draft]:
        """Commit all writes in the block atomically as one version. Nothing is committed if the block raises.

        With `from_scratch`, the new version contains only the tables written in the block.
        """
        current = self.snapshot()
        tables = {} if from_scratch else current.tables
        draft = Draft(self, current.version + 1, tables, current.notes)
        yield draft
        pointer = json.dumps(
            {"version": draft.version, "tables": draft.tables, "notes": draft.notes}
        )
        self._pointers.create_text(
            _pointer_name(draft.version), pointer, f"{uuid.uuid4().hex}.draft"
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Create or overwrite one table in a new version, and return the stored rows."""
        with self.update() as draft:
            return draft.replace(table, df)


def open_store(spark: SparkSession, warehouse: str | None, name: str) -> Store:
    """Open the store `name` in a warehouse. Without one, use a temporary store that is deleted on application exit."""
    return Store(spark, f"{warehouse or create_scratch_folder(spark, name)}/{name}")


def _pointer_name(version: int) -> str:
    return f"{version:012d}.json"
