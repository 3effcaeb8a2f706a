"""Tests for token counting and BPE against the sentencepiece and tokenizers libraries."""

import hashlib
import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardloom.llm.bpe import BytePairCodec
from cardloom.llm.queries import bpe_round_trip, token_counts
from cardloom.llm.token_counts import TokenCounter
from cardloom.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import assert_same_rows, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.made_up import make_df

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

_PARTS = [
    " ",
    "  ",
    "\n",
    "\r",
    " ",
    "▁",
    "'s",
    "'",
    "Σ",
    "İ",
    "́",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*_PARTS, "the", "ing", "7", "."]) | st.text(max_size=4)
    ).map("".join),
    min_size=1,
)


@cache
def library(name: str):
    path = str(resolve_tokenizer_path(name))
    return (
        SentencePieceProcessor(model_file=path)
        if name == PIECES
        else Tokenizer.from_file(path)
    )


@cache
def ours(kind: type, name: str):
    return kind(resolve_tokenizer_path(name))


def encode_with_library(name: str, text: str | None) -> list[int]:
    if name == PIECES:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_tokenization_matches_library(name: str, texts: list[str]):
    expected = [encode_with_library(name, text) for text in texts]
    encoded = ours(BytePairCodec, name).encode_texts(pa.array(texts))
    assert encoded.to_pylist() == expected
    decoded = ours(BytePairCodec, name).decode_lists(encoded).to_pylist()
    assert decoded == [
        library(name).decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
@settings(deadline=None, max_examples=100)
@given(TEXTS)
def test_token_counts_match_library(name, texts):
    counts = ours(TokenCounter, name).count_texts(pa.array(texts))
    assert counts.to_pylist() == [
        len(encode_with_library(name, text)) for text in texts
    ]


def test_only_verified_single_tokens_use_fast_path(monkeypatch):
    counter = TokenCounter(resolve_tokenizer_path(PIECES))
    merge_inputs = []
    single_tokens = counter.whole_tokens.to_pylist()
    assert len(single_tokens) > 10_000
    assert all(
        len(encode_with_library(PIECES, f"a{token}")) == 2 for token in single_tokens
    )
    original_merged_counts = counter._model.merged_counts
    monkeypatch.setattr(
        counter._model,
        "merged_counts",
        lambda words: merge_inputs.extend(words) or original_merged_counts(words),
    )
    counter.count_texts(pa.array(["the house of the qzxwv and qzxwv"]))
    assert merge_inputs == [" qzxwv"]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=100)
@given(TEXTS)
def test_encode_and_decode_match_library(name, texts):
    assert_tokenization_matches_library(name, texts)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_long_fragments_and_common_characters_match_library(name):
    rng = random.Random(3)
    long_texts = [
        "".join(rng.choices(alphabet, k=2000))
        for alphabet in ("a", "ab", "ethan", "!.", " \n")
    ]
    char_texts = [f"a{char}b {char}{char} .{char}1" for char in map(chr, range(0x2100))]
    assert_tokenization_matches_library(name, long_texts + char_texts)


def test_forced_boundaries_do_not_split_tokens():
    can_join = ours(BytePairCodec, WORDS).can_join
    assert can_join[ord("t"), ord("h")] and not can_join[ord("a"), ord("7")]
    assert can_join.mean() < 0.1


def test_edge_case_texts_round_trip_with_lossless_tokenizer(spark):
    codec = ours(BytePairCodec, BYTES)
    counter = ours(TokenCounter, PIECES)
    columns = codec.decode(codec.encode("text")), counter.count("text")
    actual = documents(spark, EDGE_CASE_TEXTS).select(*columns).collect()
    assert actual == [
        (text or "", len(encode_with_library(PIECES, text))) for text in EDGE_CASE_TEXTS
    ]
    assert documents(spark, []).select(*columns).collect() == []
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("text")
    )
    assert invalid_utf8_df.select(columns[0]).collect() == [("a�",)]


def test_handles_long_texts_duplicate_rows_and_column_name_collisions(spark):
    long_text = random_sentence(random.Random(4), 120_000)
    texts = [long_text, "twice", "twice", None, long_text[:40_000].replace(" ", "")]
    docs = with_clashing_columns(documents(spark, texts, ids=[1, 2, 2, None, 3]))
    round_trip_col = ours(BytePairCodec, WORDS).round_trip("text")
    actual = docs.withColumns(
        {"count": ours(TokenCounter, PIECES).count("text"), "coded": round_trip_col}
    )

    def build_expected_row(row: dict) -> dict:
        ids = encode_with_library(WORDS, row["text"])
        decoded = library(WORDS).decode(ids, skip_special_tokens=False)
        count = len(encode_with_library(PIECES, row["text"]))
        return row | {"count": count, "coded": {"ids": ids, "decoded": decoded}}

    assert_same_rows(actual, list(map(build_expected_row, records(docs))))


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df(
        spark,
        [(None,), ([],), ([64, None, -1, 10**6, 65],), ([127],)],
        "ids array<int>",
    )
    decoded = ids_df.select(ours(BytePairCodec, BYTES).decode(ids_df.ids)).collect()
    assert decoded == [("",), ("",), ("ab",), (library(BYTES).decode([127]),)]


def test_rejects_tokenizer_that_depends_on_cross_word_context(tmp_path):
    spec = json.loads(resolve_tokenizer_path(BYTES).read_bytes())
    spec["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (path := tmp_path / "stripping.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="each word on its own"):
        BytePairCodec(path)


def test_sample_corpus_token_counts_match_library(spark, data_dir, sample_texts):
    def build_expected_row(doc_id: int, text: str) -> dict:
        size = len(text.encode())
        count = len(encode_with_library(PIECES, text))
        return {
            "doc_id": doc_id,
            "n_bytes": size,
            "n_tokens": count,
            "over_limit": count > 4096,
        }

    actual = token_counts(spark, data_dir)
    assert_same_rows(actual, [build_expected_row(*row) for row in sample_texts.items()])


def test_sample_corpus_encoding_matches_library(spark, data_dir, sample_texts):
    def build_expected_row(doc_id: int, text: str) -> dict:
        ids = encode_with_library(WORDS, text)
        decoded = library(WORDS).decode(ids, skip_special_tokens=False)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }

    actual = bpe_round_trip(spark, data_dir)
    assert_same_rows(actual, [build_expected_row(*row) for row in sample_texts.items()])
