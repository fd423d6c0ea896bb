from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import simple8b
from fleetgauge.llm.token_files import TokenFile, read_token_files, write_token_files
from fleetgauge.llm.tokens import Encoder, default_tokenizer_file
from fleetgauge.session import session_setting
from tests.llm.corpora import edge_case_documents, prose

UINT_LISTS = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=130)
)
FRAGMENTS = [
    *"aZéß×àяω漢😀.,!÷'1 \n\t\x00\x1c\x85\xa0 　́",
    "'s",
    "  ",
    " the",
    "<|endoftext|>",
]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(UINT_LISTS, max_size=6), st.sampled_from([1, 7, 128, 1024]))
def test_simple8b_round_trips_full_stream_and_each_block(runs, block_size):
    values = np.array([value for run in runs for value in run], np.uint64)
    words, offsets = simple8b.encode(values, block_size)
    assert simple8b.decode(words).tolist() == values.tolist()
    for i, block in enumerate(np.split(words, offsets[1:])):
        assert (
            simple8b.decode(block).tolist()
            == values[i * block_size :][:block_size].tolist()
        )


@pytest.mark.parametrize(
    ("values", "selectors"),
    [
        ([0] * 120, [0]),
        ([1] * 60, [1]),
        ([32767] * 4 + [32768] * 3, [11, 12]),
        ([2**60 - 1, 2**60], [simple8b.SINGLE, simple8b.SINGLE, simple8b.ESCAPE]),
    ],
)
def test_simple8b_chooses_densest_selector(values, selectors):
    words, _ = simple8b.encode(np.array(values, np.uint64), 1024)
    assert (words >> np.uint64(60)).tolist() == selectors


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_library(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(tokenizer.to_str(), 0), tokenizer


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_fragment_encoding_matches_full_text_encoding(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_token_files_round_trip_in_doc_id_order(spark, documents, tokenizer, tmp_path):
    rng = random.Random(3)
    rows = [
        (doc_id, prose(rng, rng.randrange(200)))
        for doc_id in rng.sample(range(5000), 200)
    ]
    rows += edge_case_documents()
    docs_df = documents(rows, "ids", "start")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        files_df = write_token_files(
            docs_df, str(tmp_path), default_tokenizer_file(), block_size=64
        )
    assert files_df.count() > 1
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    decoded = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    )
    assert decoded == Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 0) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_empty_input_returns_no_documents(spark, documents, tmp_path):
    write_token_files(documents([]), str(tmp_path), default_tokenizer_file())
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_rejects_incomplete_directories_and_truncated_files(spark, documents, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents([(1, "some words")]), str(tmp_path), default_tokenizer_file()
    )
    data = next(tmp_path.glob("part-*")).read_bytes()
    for truncated in (data[:-8], data[8:], b""):
        with pytest.raises(ValueError, match="not a whole"):
            TokenFile(pa.BufferReader(truncated))
