import os
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from shelfline.llm.encoder import Encoder, encoder_for
from shelfline.llm.queries import TOKENIZER_FILE, read_corpus_table, token_file_report
from shelfline.llm.token_files import TokenFileLayout, write_token_files
from tests.helpers import data_dir, plan_of, collect_records, collect_sorted_tuples
from tests.llm.corpus import documents, prose, make_texts

EDGE_CASE_FRAGMENTS = [
    "a",
    "J",
    "Σ",
    "É",
    "s",
    "'",
    ".",
    ",",
    "!",
    "7",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "̌",
    "́",
    "字",
    "😀",
    "<|endoftext|>",
    "<|Endoftext|>",
    "é",
    "ß",
    "ÿ",
    "÷",
    "the",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizers():
    return {
        name: Tokenizer.from_file(tokenizer_path(name))
        for name in (TOKENIZER_FILE, "byte_bpe_50k.json")
    }


@pytest.fixture(scope="module")
def ids_of(tokenizers):
    return lambda text: [
        *tokenizers[TOKENIZER_FILE].encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@pytest.mark.parametrize(
    ("name", "by_words"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(tokenizers, name, by_words, texts):
    encoder = encoder_for(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    offsets, ids = encoder.encode(make_texts(*texts))
    assert encoder.by_words == by_words and encoder.has_shortcut
    assert [list(token_ids) for token_ids in np.split(ids, offsets[1:-1])] == [
        tokenizers[name].encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("change", ["strip accents", "add a word"])
def test_fast_path_is_disabled_by_accent_stripping_or_added_word(change):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    text = "a café bazzqar in zürich"
    if change == "add a word":
        tokenizer.add_tokens(["zzq"])
    else:
        tokenizer.normalizer = normalizers.BertNormalizer(strip_accents=True)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.has_shortcut
    assert (
        list(encoder.encode(make_texts(text))[1])
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [
        ("dictionary", "RLE_DICTIONARY"),
        ("delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_files_are_sorted_match_layout_and_support_pushdown(
    spark, tmp_path, ids_of, encoding, stored_as
):
    random = Random(7)
    rows = [
        (n, prose(random, random.randint(0, 300)), f"s{n % 3}") for n in range(-50, 250)
    ]
    layout = TokenFileLayout(
        encoding, row_group_bytes=2**14, page_bytes=2**11, page_rows=4, shards=3
    )
    files = write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path(),
        2,
        ["source", "ids"],
        layout,
    )

    parts = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    expected_ids = [id for _, text, _ in rows for id in ids_of(text)]
    assert [
        id for part in parts for ids in part.read()["ids"].to_pylist() for id in ids
    ] == expected_ids
    for part in parts:
        row_group = part.metadata.row_group(0)
        ids = row_group.column(row_group.num_columns - 1)
        assert (
            part.num_row_groups > 1
            and stored_as in ids.encodings
            and ids.has_offset_index
        )
        assert (
            "DELTA_BINARY_PACKED" in row_group.column(0).encodings
            and row_group.column(0).has_column_index
        )

    filtered_df = files.read().where("doc_id = 7").select("metadata.source", "n_tokens")
    assert collect_sorted_tuples(filtered_df) == [("s1", len(ids_of(rows[57][1])))]
    assert "EqualTo(doc_id,7)" in plan_of(filtered_df) and "array<int>" not in plan_of(
        filtered_df
    )
    for start, end in (
        (0, 1),
        (5000, 5003),
        (100, len(expected_ids) + 9),
        (70, 70),
        (len(expected_ids), len(expected_ids) + 5),
    ):
        range_df = files.read_tokens(start, end).orderBy("start")
        assert [
            id for row in collect_records(range_df) for id in row["ids"]
        ] == expected_ids[start:end]


def test_handles_edge_case_rows_and_rejects_existing_path(spark, tmp_path, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (4, prose(Random(8), 60_000)),
        (None, "last"),
    ]
    files = write_token_files(
        documents(spark, rows), str(tmp_path / "odd"), tokenizer_path(), 2
    )
    assert [
        (row["doc_id"], row["ids"])
        for row in collect_records(files.read().orderBy("start"))
    ] == [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path / "none"), tokenizer_path(), 2
        )
        .read()
        .count()
        == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, []), str(tmp_path / "odd"), tokenizer_path(), 2
        )


def test_report_matches_reference_tokenizer(spark, ids_of):
    folder = data_dir("sf0.001")
    encoded = {
        id: ids_of(text)
        for id, text in sorted(
            collect_sorted_tuples(read_corpus_table(spark, folder), "doc_id", "text")
        )
    }
    assert sorted(collect_sorted_tuples(token_file_report(spark, folder))) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(
            encoded.items(), accumulate(map(len, encoded.values()), initial=0)
        )
    ]
