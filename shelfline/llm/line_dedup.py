"""Cross-document line deduplication using a sharded minimal perfect hash index.

A line's *key* is the line with surrounding whitespace stripped and ASCII letters lowercased. Distinct keys that
occur in multiple documents are sharded by their 128-bit hash. Each shard consists of a minimal perfect hash function
and the three arrays it indexes: fingerprints, document counts and first documents. This takes about 20 bytes per key
regardless of line length, and line text is never shuffled for comparison.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.llm.arrays import (
    from_list_array,
    is_run_start,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from shelfline.llm.perfect_hash import PerfectHash
from shelfline.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    checkpoint,
    checkpoint_and_measure,
    take_columns,
    select_keyed_texts,
    map_texts,
)
from shelfline.llm.texts import Texts
from shelfline.operators import joins
from shelfline.session import get_shuffle_partitions

MIN_CHARS = 10
MIN_DOCUMENTS = 2
# Approximate number of lines per task when building or probing a shard.
LINES_PER_SHARD = 250_000
# Maximum index size to broadcast. Above this, line hashes are shuffled to the shards instead.
BROADCAST_BYTES = 32 * 2**20

_SHARD_SCHEMA = "shard int, lanes int, bits binary, level_sizes array<int>, fingerprints binary, counts binary, first_docs binary"
_BYTES_PER_KEY = 21
_RESULT_SCHEMA = "doc_id long, text binary, n_lines long, dropped array<int>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    lines_per_shard: int = LINES_PER_SHARD,
    broadcast_bytes: int = BROADCAST_BYTES,
    places_bytes: int = joins.BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate lines whose key has at least `min_chars` code points and occurs in at least `min_documents` documents.

    The document with the smallest doc_id keeps all its copies of the line. Returns one row per input row: doc_id,
    `text` (the remaining lines), n_lines (the original line count) and `dropped` (zero-based line numbers). A null
    or empty text counts as one empty line. Rows with the same id count as one document, as do rows with a null id,
    which sort last. Other columns are ignored.

    Texts are shuffled only if the index exceeds `broadcast_bytes` and the dropped line positions exceed `places_bytes`.
    """
    texts = select_keyed_texts(docs)
    index = LineIndex.of(
        texts, min_chars, min_documents, lines_per_shard, broadcast_bytes
    )
    deduplicated = (
        index.probe_in_place(texts)
        if index.is_small
        else _drop_lines(texts, index.probe_at_shards(), places_bytes)
    )
    return with_columns(deduplicated, text="string(text)")


@dataclass(frozen=True)
class LineIndex:
    """A checkpointed index with one row per shard, plus the checkpointed line hashes it was built from."""

    shards: DataFrame
    hashes: DataFrame
    shard_count: int
    is_small: bool
    min_chars: int
    min_documents: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        min_chars: int,
        min_documents: int,
        lines_per_shard: int,
        broadcast_bytes: int,
    ) -> "LineIndex":
        def build_shard(keys: pa.Table) -> pa.Table:
            salt_count = -(-keys["documents"].to_numpy().sum() // lines_per_shard)
            shard = {
                "shard": keys["shard"][0],
                "lanes": pa.scalar(salt_count, pa.int32()),
                **_Shard.of(keys).to_row(),
            }
            return pa.table({name: pa.array([value]) for name, value in shard.items()})

        hashes, line_stats = checkpoint_and_measure(
            _line_hashes(texts, min_chars), count="count(*)"
        )
        # Comparing min and max doc_key detects two distinct documents without the shuffle of a distinct count.
        doc_count_expr = "count(DISTINCT doc_key)" if min_documents > 2 else "count(*)"
        doc_frequencies = hashes.groupBy("high", "low").agg(
            *aliased_columns(
                documents=doc_count_expr,
                first_doc="min(doc_key)",
                last_doc="max(doc_key)",
            )
        )
        duplicate_keys, key_stats = checkpoint_and_measure(
            doc_frequencies.where("first_doc < last_doc").drop("last_doc"),
            count="count(*)",
        )
        is_small = key_stats["count"] * _BYTES_PER_KEY <= broadcast_bytes
        # With a broadcast index, every batch probes every shard, so the shard count must not scale with corpus size.
        shard_count = (key_stats if is_small else line_stats)[
            "count"
        ] // lines_per_shard + 1
        shards = (
            with_columns(duplicate_keys, shard=f"int(pmod(high, {shard_count}))")
            .groupBy("shard")
            .applyInArrow(build_shard, _SHARD_SCHEMA)
        )
        return cls(
            checkpoint(shards), hashes, shard_count, is_small, min_chars, min_documents
        )

    def probe_in_place(self, texts: DataFrame) -> DataFrame:
        """Drop duplicate lines, broadcasting all shards to avoid shuffling the documents."""
        shard_count = self.shard_count
        min_chars = self.min_chars
        min_documents = self.min_documents
        shards = {
            row["shard"]: _Shard.from_row(row)
            for row in self.shards.toArrow().to_pylist()
        }
        shards = texts.sparkSession.sparkContext.broadcast(shards)

        def probe_and_drop(batch: pa.RecordBatch, texts: Texts) -> Columns:
            lines = _Lines.of(texts)
            line_indices, keys = lines.hashed(min_chars)
            doc_keys = batch["doc_key"].to_numpy()[lines.rows[line_indices]]
            drop_mask = np.zeros(len(lines.rows), bool)
            for shard_id, key_indices in _partition_by_shard(keys, shard_count):
                if shard_id in shards.value:
                    drop_mask[line_indices[key_indices]] = shards.value[
                        shard_id
                    ].is_repeat(keys[key_indices], doc_keys[key_indices], min_documents)
            return {"doc_id": batch["doc_id"], **lines.without(drop_mask)}

        return map_texts(texts, probe_and_drop, _RESULT_SCHEMA)

    def probe_at_shards(self) -> DataFrame:
        """Return the positions of the lines to drop (`places`) for each affected document.

        Line hashes are shuffled to their shards. Shards with hot keys are replicated across salt buckets (`lanes`).
        """
        min_documents = self.min_documents

        def probe(queries: pa.Table, shard_table: pa.Table) -> pa.Table:
            shard = _Shard.from_row(shard_table.to_pylist()[0])
            is_duplicate = shard.is_repeat(
                _extract_keys(queries), queries["doc_key"].to_numpy(), min_documents
            )
            return queries.filter(is_duplicate).select(
                [*DOCUMENT_KEY_COLUMNS, "places"]
            )

        hashes = with_columns(self.hashes, shard=f"int(pmod(high, {self.shard_count}))")
        salt_counts = joins.broadcast_materialised_if_small(
            self.shards.select("shard", "lanes")
        )
        salted_hashes = with_columns(
            hashes.join(salt_counts, "shard"),
            lane="pmod(hash(doc_key, text_key), lanes)",
        ).drop("lanes")
        shard_replicas = with_columns(
            self.shards, shard="shard", lane="explode(sequence(0, lanes - 1))"
        ).drop("lanes")
        partition_count = get_shuffle_partitions(hashes.sparkSession)
        group_keys = ["shard", "lane"]
        duplicates = (
            salted_hashes.repartition(partition_count, *group_keys)
            .groupBy(*group_keys)
            .cogroup(shard_replicas.groupBy(*group_keys))
            .applyInArrow(probe, "doc_key long, text_key int, places array<int>")
        )
        return duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            *aliased_columns(places="flatten(collect_set(places))")
        )


@dataclass(frozen=True)
class _Shard:
    """Lookup arrays for one shard. A fingerprint is the half of a key's hash that is not used for sharding."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    first_docs: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Shard":
        keys = _extract_keys(table)
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        counts = np.minimum(table["documents"].to_numpy(), 2**32 - 1).astype("<u4")
        return cls(
            perfect_hash,
            keys[slot_order, 1],
            counts[slot_order],
            table["first_doc"].to_numpy()[slot_order],
        )

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> "_Shard":
        return cls(
            PerfectHash(row["bits"], row["level_sizes"]),
            np.frombuffer(row["fingerprints"], "<u8"),
            np.frombuffer(row["counts"], "<u4"),
            np.frombuffer(row["first_docs"], "<i8"),
        )

    def to_row(self) -> dict[str, Any]:
        return {
            "bits": self.function.bits,
            "level_sizes": pa.scalar(self.function.level_sizes, pa.list_(pa.int32())),
            "fingerprints": self.fingerprints.tobytes(),
            "counts": self.counts.tobytes(),
            "first_docs": self.first_docs.tobytes(),
        }

    def is_repeat(
        self, keys: np.ndarray, doc_keys: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the keys that occur in at least `min_documents` documents and first occur in another one."""
        slots = self.function.slots(keys)
        is_indexed = self.fingerprints[slots] == keys[:, 1]
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.first_docs[slots] != doc_keys)
        )


@dataclass(frozen=True)
class _Places:
    """Lookup table of dropped line positions by document. Uses a fraction of the memory of a broadcast join."""

    function: PerfectHash
    by_slot: pa.Table

    @classmethod
    def of(cls, table: pa.Table) -> "_Places":
        keys = _extract_keys(table, DOCUMENT_KEY_COLUMNS)
        perfect_hash = PerfectHash.of(keys)
        return cls(
            perfect_hash,
            table.take(np.argsort(perfect_hash.slots(keys))).combine_chunks(),
        )

    def find(self, batch: pa.RecordBatch) -> pa.ListArray:
        """Look up the line positions to drop for each document in the batch; null if it has none."""
        keys = _extract_keys(batch, DOCUMENT_KEY_COLUMNS)
        slots = self.function.slots(keys)
        is_indexed = slots >= 0
        is_indexed[is_indexed] = (
            _extract_keys(self.by_slot.take(slots[is_indexed]), DOCUMENT_KEY_COLUMNS)
            == keys[is_indexed]
        ).all(axis=1)
        return (
            self.by_slot["places"]
            .take(pa.array(slots, mask=~is_indexed))
            .combine_chunks()
        )


@dataclass(frozen=True)
class _Lines:
    """Flattened lines of a batch. `rows` maps each line to its text, and `offsets` maps each text to its first line."""

    values: pa.Array
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Lines":
        line_lists = pc.split_pattern(texts.to_binary(), b"\n")
        line_counts = line_lists.value_lengths().to_numpy()
        return cls(
            line_lists.flatten(),
            parent_indices(line_counts),
            lengths_to_offsets(line_counts),
        )

    def hashed(self, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and key hashes of the lines whose key has at least `min_chars` code points."""
        line_indices, digests = [], []
        for line_index, line in enumerate(self.values.to_numpy(zero_copy_only=False)):
            key = line.strip().lower()
            if (
                len(key) >= 4 * min_chars
                or len(key.translate(None, _CONTINUATION_BYTES)) >= min_chars
            ):
                line_indices.append(line_index)
                digests.append(xxh3_128_digest(key))
        return np.array(line_indices, np.int64), np.frombuffer(
            b"".join(digests), "<u8"
        ).reshape(-1, 2)

    def places(self, line_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level line indices to line positions within each text."""
        return line_indices - self.offsets[self.rows[line_indices]]

    def without(self, drop_mask: np.ndarray) -> Columns:
        dropped_offsets = lengths_to_offsets(drop_mask)[self.offsets]
        retained_lines = pa.LargeListArray.from_arrays(
            self.offsets - dropped_offsets, self.values.filter(~drop_mask)
        )
        return {
            "text": pc.binary_join(retained_lines, pa.scalar(b"\n", pa.large_binary())),
            "n_lines": np.diff(self.offsets),
            "dropped": pa.LargeListArray.from_arrays(
                dropped_offsets, self.places(np.flatnonzero(drop_mask))
            ),
        }


def _line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and distinct key, with both halves of the key's hash and its line positions."""

    def hash_lines(batch: pa.RecordBatch, texts: Texts) -> Columns:
        lines = _Lines.of(texts)
        line_indices, keys = lines.hashed(min_chars)
        order = np.lexsort(keys.T)
        line_indices, (high, low) = line_indices[order], keys[order].view(np.int64).T
        rows = lines.rows[line_indices]
        is_first = is_run_start(high, low, rows)
        positions = pa.LargeListArray.from_arrays(
            run_offsets(high, low, rows), lines.places(line_indices)
        )
        return {
            **take_columns(batch, DOCUMENT_KEY_COLUMNS, rows[is_first]),
            "high": high[is_first],
            "low": low[is_first],
            "places": positions,
        }

    return map_texts(
        texts,
        hash_lines,
        "high long, low long, doc_key long, text_key int, places array<int>",
    )


def _drop_lines(
    texts: DataFrame, drop_positions: DataFrame, places_bytes: int
) -> DataFrame:
    """Drop the lines at `drop_positions`, broadcasting the positions if their measured size fits in `places_bytes`."""

    def drop_from_batch(batch: pa.RecordBatch, texts: Texts) -> Columns:
        lines = _Lines.of(texts)
        offsets, positions = from_list_array(
            batch["places"]
            if broadcast_lookup is None
            else broadcast_lookup.value.find(batch)
        )
        drop_mask = np.zeros(len(lines.rows), bool)
        drop_mask[positions + np.repeat(lines.offsets[:-1], np.diff(offsets))] = True
        return {"doc_id": batch["doc_id"], **lines.without(drop_mask)}

    drop_positions, stats = checkpoint_and_measure(
        drop_positions, size="coalesce(sum(16L + 4L * size(places)), 0)"
    )
    is_small = stats["size"] <= places_bytes
    broadcast_lookup = (
        texts.sparkSession.sparkContext.broadcast(_Places.of(drop_positions.toArrow()))
        if is_small
        else None
    )
    return map_texts(
        texts if is_small else texts.join(drop_positions, DOCUMENT_KEY_COLUMNS, "left"),
        drop_from_batch,
        _RESULT_SCHEMA,
    )


def _extract_keys(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str] = ("high", "low")
) -> np.ndarray:
    return np.column_stack([table[column].to_numpy() for column in columns]).view(
        np.uint64
    )


def _partition_by_shard(
    keys: np.ndarray, shard_count: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group the keys by shard, yielding the shard id and key indices of each non-empty group."""
    shard_ids = keys[:, 0].view(np.int64) % shard_count
    order = np.argsort(shard_ids)
    group_offsets = run_offsets(shard_ids[order])
    for start, end in zip(group_offsets[:-1], group_offsets[1:]):
        yield int(shard_ids[order[start]]), order[start:end]
