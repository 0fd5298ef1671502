"""Report queries that run each operator on a data directory with its standard settings."""

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.arrays import from_list_array
from shelfline.llm.decontamination import find_leaks, split_questions_and_answers
from shelfline.llm.jaccard_join import near_duplicate_components
from shelfline.llm.line_dedup import remove_repeated_lines
from shelfline.llm.long_repeats import remove_long_repeats
from shelfline.llm.mixing import mix_sources
from shelfline.llm.steps import Columns, map_partitions
from shelfline.llm.token_files import write_token_files
from shelfline.llm.top_k_search import quantise, search_top_k
from shelfline.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from shelfline.llm.unit_dedup import remove_repeated_units
from shelfline.sources.scratch import create_scratch_folder
from shelfline.sources.tables import get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Shorter repeats are treated as common phrases and kept.
PASSAGE_WORDS = 25
# Hold out a quarter of the documents for evaluation; their labels are excluded from training.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

_REMOVED_BYTES = (
    "aggregate(removed, 0L, (bytes, span) -> bytes + span.end - span.start)"
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def long_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the rest."""
    return remove_long_repeats(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_REMOVED_BYTES} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passages each document repeats from earlier text, at word granularity, with a digest of the rest."""
    docs = read_corpus_table(spark, data_dir)
    return remove_repeated_units(
        docs, "clause", PASSAGE_WORDS, passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        f"octet_length(text) + {_REMOVED_BYTES} AS n_bytes",
        f"{_REMOVED_BYTES} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
        "removed AS removed_spans",
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's lines occur in an earlier document, with a digest of the remaining lines."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingle count and the lowest doc_id in its near-duplicate component."""
    return near_duplicate_components(read_corpus_table(spark, data_dir))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    leaks_df = find_leaks(
        read_corpus_table(spark, data_dir), benchmark_items(spark, data_dir)
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "leaks",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(f"NOT {IS_HELD_OUT}")
    return ToxicityModel.fit(read_corpus_table(spark, data_dir), labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's holdout flag, toxicity score and predicted label."""
    return (
        toxicity_model(spark, data_dir)
        .score(read_corpus_table(spark, data_dir))
        .selectExpr(
            "doc_id",
            f"{IS_HELD_OUT} AS held_out",
            "score",
            f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        )
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's source target and how many of its words the mix uses."""
    return mix_sources(read_corpus_table(spark, data_dir)).usage()


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and report their checksums. See `encode_and_check`."""
    return encode_and_check(read_corpus_table(spark, data_dir))


def encode_and_check(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's start, token count and CRC-32 of its token ids.

    If `folder` is omitted, the files last until the application ends. `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            offsets, ids = from_list_array(batch["ids"])
            ids = ids.astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in zip(offsets[:-1], offsets[1:])
            ]
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "ids_crc32": checksums,
            }

    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files = write_token_files(
        docs,
        folder or create_scratch_folder(docs.sparkSession, "tokens"),
        tokenizer_path,
        END_ID,
    )
    return map_partitions(
        token_files.read(),
        add_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every twentieth vector, with components quantised to 1/64."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)
