"""Corpus preparation pipeline: filter toxic text, deduplicate, decontaminate, mix sources and write token files.

Each stage takes a session, the previous stage's output, and the data directory, which holds the labels and
benchmark items. Output is checkpointed between stages, so losing an executor only reruns one stage's tasks.
All stages except the last preserve their input columns, and every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.decontamination import drop_contaminated
from shelfline.llm.jaccard_join import drop_near_duplicates
from shelfline.llm.mixing import mix_sources
from shelfline.llm.queries import (
    benchmark_items,
    encode_and_check,
    read_corpus_table,
    toxicity_model,
)
from shelfline.llm.steps import checkpoint
from shelfline.sources.scratch import scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null and empty texts are kept, and duplicate rows get the same result."""
    return toxicity_model(spark, data_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id (nulls last). Texts with no words are not matched."""
    return drop_near_duplicates(docs)


def without_test_items(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item. Null and empty texts are kept, and duplicate rows get the same result."""
    return drop_contaminated(docs, benchmark_items(spark, data_dir))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Texts with no words are dropped, duplicate rows count as one document, and null is treated as a separate source.
    """
    return mix_sources(docs).whole_documents(docs)


def encoded(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files and return each row's start offset, length and checksum. Null text is treated as empty."""
    return encode_and_check(docs, folder)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_test_items),
    ("mixing", mixed),
    ("token_files", encoded),
]


def run(
    spark: SparkSession, data_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `data_dir`. Pass a new `token_folder` to keep the token files permanently."""
    *preprocessing_stages, (_, encode) = STAGES
    docs = read_corpus_table(spark, data_dir)
    with scratch_scope():
        for _, stage in preprocessing_stages:
            docs = checkpoint(stage(spark, docs, data_dir))
        return encode(spark, docs, data_dir, token_folder)
