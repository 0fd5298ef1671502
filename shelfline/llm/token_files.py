"""Store a tokenized corpus in Parquet list columns, laid out for predicate pushdown and column pruning.

A token directory contains two tables. `tokens` has one row per document, sorted by doc_id within and across files:
doc_id, shard, shard_start (the token offset within the shard), n_tokens, optional metadata, and `ids`. `shards`
has one row per file with its global token offset, and is written last. Row group and page sizes are set explicitly,
and the page index stores min/max statistics for every page. A filter on doc_id or token position therefore skips
files, row groups and pages, and metadata-only queries never read the token ids.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.sql import with_columns, aliased_columns, quoted
from shelfline.llm.arrays import bounded_slices, to_list_array
from shelfline.llm.encoder import encoder_for
from shelfline.llm.steps import Columns, map_partitions
from shelfline.llm.texts import Texts
from shelfline.operators.joins import broadcast_materialised_if_small
from shelfline.session import get_shuffle_partitions

_ENCODE_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout options. `encoding` applies to the token ids: "dictionary", or "delta" for bit-packed deltas.

    The other columns are sorted or small, so they always use delta encoding. Defaults to one shard per shuffle
    partition.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128
    shards: int | None = None

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Row sizes vary by a factor of 1000, so the writer must check its buffered size frequently.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a token directory."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return doc_id, `start` (the global token offset), n_tokens, `metadata` if present, and `ids`."""
        return self._placed(self._table("tokens"))

    def read_tokens(self, start: int, end: int) -> DataFrame:
        """Read the global token range [`start`, `end`), returning doc_id, `start` and `ids` per document slice."""
        shards_df = self._table("shards").where(
            f"first_token < {end} AND first_token + tokens > {start}"
        )
        first_shard, last_shard = shards_df.selectExpr(
            "min(struct(shard, first_token))", "max(struct(shard, first_token))"
        ).first()
        predicate = "false"
        if first_shard is not None and start < end:
            max_doc_tokens = (
                shards_df.where(f"shard = {first_shard.shard}").first().longest
            )
            predicate = (
                f"(shard > {first_shard.shard} OR shard = {first_shard.shard} AND shard_start > {start - first_shard.first_token - max_doc_tokens})"
                f" AND (shard < {last_shard.shard} OR shard = {last_shard.shard} AND shard_start < {end - last_shard.first_token})"
            )
        overlapping_df = self._placed(self._table("tokens").where(predicate)).where(
            f"start + n_tokens > {start}"
        )
        slice_start = f"greatest(start, {start})"
        slice_end = f"least(start + n_tokens, {end})"
        return overlapping_df.select(
            "doc_id",
            *aliased_columns(
                start=slice_start,
                ids=f"slice(ids, int({slice_start} - start) + 1, int({slice_end} - {slice_start}))",
            ),
        )

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        shards_df = broadcast_materialised_if_small(
            self._table("shards").select("shard", "first_token")
        )
        passthrough_columns = [
            name
            for name in tokens_df.columns
            if name not in ("doc_id", "shard", "shard_start")
        ]
        return tokens_df.join(shards_df, "shard").selectExpr(
            "doc_id", "first_token + shard_start AS start", *passthrough_columns
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    metadata_columns: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenize each text, append `eos_token_id`, and write a new token directory. Fails if one already exists.

    `metadata_columns` are stored in a `metadata` struct; other columns are ignored. A null or empty text produces
    only the EOS token. Rows are not deduplicated, so a data mix can repeat documents: rows with the same doc_id are
    adjacent and ordered by text hash, and rows with a null doc_id come last.
    """
    spark = docs_df.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_offset = 0
        for batch in batches:
            for row_slice in bounded_slices(
                Texts.of(batch["text"]).offsets, _ENCODE_BATCH_BYTES
            ):
                chunk = batch[row_slice]
                offsets, token_ids = encoder_for(tokenizer_broadcast.value).encode(
                    Texts.of(chunk["text"])
                )
                offsets, token_ids = offsets + np.arange(len(offsets)), np.insert(
                    token_ids, offsets[1:], eos_token_id
                )
                yield {
                    **dict(zip(chunk.column_names, chunk.columns)),
                    "shard_start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(offsets, token_ids),
                }
                shard_offset += len(token_ids)

    metadata_exprs = (
        [f"struct({', '.join(map(quoted, metadata_columns))}) AS metadata"]
        if metadata_columns
        else []
    )
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "binary(text) AS text",
        "xxhash64(text) AS text_key",
        *metadata_exprs,
    )
    sort_keys = [texts_df.doc_id.asc_nulls_last(), texts_df.text_key]
    texts_df = texts_df.repartitionByRange(
        layout.shards or get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    metadata_ddl = (
        f"{texts_df.select('metadata').schema.toDDL()}, " if metadata_columns else ""
    )
    tokens_df = map_partitions(
        with_columns(texts_df, shard="spark_partition_id()"),
        tokenize_partition,
        f"doc_id long, shard int, shard_start long, n_tokens long, {metadata_ddl}ids array<int>",
    )
    tokens_df.write.options(**layout.writer_options()).parquet(f"{output_dir}/tokens")

    shard_stats_df = (
        spark.read.parquet(f"{output_dir}/tokens")
        .groupBy("shard")
        .agg(
            *aliased_columns(
                documents="count(*)", tokens="sum(n_tokens)", longest="max(n_tokens)"
            )
        )
    )
    with_columns(
        shard_stats_df, first_token="sum(tokens) OVER (ORDER BY shard) - tokens"
    ).write.parquet(f"{output_dir}/shards")
    return TokenFiles(spark, output_dir)
