"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.texts import Texts
from tests.helpers import make_df

SYLLABLES = ("ba", "do", "ké", "li", "mu", "na", "or", "pe", "ri", "sa", "tü", "vo")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc_key",
    "text_key",
    "row",
    "row_key",
    "copy",
    "times",
    "count",
    "size",
    "score",
    "rank",
    "start",
    "key",
    "shard",
    "leaks",
    "ids",
    "set_id",
    "first",
    "path",
    "value",
    "toxic",
    "odd name.x",
)


def prose(random: Random, words: int) -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(random: Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.sample(range(len(words)), num_edits):
        words[position] = prose(random, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text[, source]) rows, with extra columns to test name collisions."""
    docs = make_df(spark, "doc_id long, text string, source string", rows).repartition(
        3
    )
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_texts(*texts: str | bytes | None) -> Texts:
    return Texts.of(
        pa.array(
            [text.encode() if isinstance(text, str) else text for text in texts],
            pa.binary(),
        )
    )


def run_statement(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{folder}/{table_name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()
