import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.arrays import bounded_slices, lengths_to_offsets
from shelfline.llm.steps import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    skew_join,
    checkpoint,
    map_partitions,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_texts

TEXTS = st.lists(
    st.none() | st.text("aAbéÉ1 \n\t.—\0", max_size=30), min_size=1, max_size=5
)


@settings(max_examples=200)
@given(texts=TEXTS)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    expected = {
        "spaced_words": [(text or "").encode().lower().split() for text in texts],
        "plain_words": [
            [word.encode() for word in re.findall(r"\w+", (text or "").lower())]
            for text in texts
        ],
    }
    for method, expected_words in expected.items():
        words = getattr(make_texts(*texts), method)()
        flattened = sum(expected_words, [])
        assert (words.to_binary().to_pylist(), list(words.counts)) == (
            flattened,
            [*map(len, expected_words)],
        )
        assert (
            len(set(zip(flattened, words.hashes())))
            == len(set(flattened))
            == len(set(words.hashes()))
        )


def test_invalid_utf8_bytes_separate_words():
    # The input is deliberately malformed UTF-8.
    assert make_texts(b"Good\xff\xfebad").plain_words().to_binary().to_pylist() == [
        b"good",
        b"bad",
    ]


def test_only_single_row_slices_exceed_size_limit():
    slices = bounded_slices(lengths_to_offsets(np.array([2, 3, 9, 0, 5, 1])), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_skew_join_distributes_hot_key_and_matches_regular_join(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr("id", "IF(id % 3 > 0, 7, id) AS key")
    lookup_df = session.range(1000).selectExpr("id AS key", "-id AS negated")
    joined = skew_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row[1]
            for row in joined.selectExpr("spark_partition_id() AS p")
            .groupBy("p")
            .count()
            .collect()
        )
        < 3000
    )


def test_checkpoint_preserves_session_config(spark):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert checkpoint(spark.range(5).distinct()).count() == 5
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec


@pytest.mark.parametrize("chosen", [None, 2 * BATCH_BYTES])
def test_map_partitions_limits_batch_bytes_for_long_texts(spark, chosen):
    session, text_bytes = spark.newSession(), 200_000
    if chosen:
        session.conf.set(BATCH_BYTES_SETTING, chosen)
    df = session.range(100, numPartitions=1).selectExpr(
        f"repeat('x', {text_bytes}) AS text"
    )
    batch_sizes = map_partitions(
        df,
        lambda batches: ({"rows": [batch.num_rows]} for batch in batches),
        "rows long",
    )
    total_rows, max_batch_rows = batch_sizes.selectExpr(
        "sum(rows)", "max(rows)"
    ).first()
    assert total_rows == 100
    assert max_batch_rows * text_bytes == pytest.approx(
        chosen or BATCH_BYTES, abs=2 * text_bytes
    )
