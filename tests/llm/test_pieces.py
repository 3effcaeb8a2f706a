"""Tests for the backtracking encoder against reference BPE and the sentencepiece library."""

import hashlib
import pickle
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardloom.llm.pieces import MAX_CACHED_WORD_LENGTH, SentencePieceCodec, WordSplitter
from cardloom.llm.queries import PIECE_TOKENIZER, piece_round_trip
from cardloom.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import index_by_key, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    CLASHING_NAMES,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.made_up import make_df


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(resolve_tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_TOKENIZER))
    )


def reference_merge_pieces(word: str, scores: dict[str, int]) -> list[str]:
    parts = list(word)
    while mergeable := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        best = max(mergeable, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


@settings(deadline=None, max_examples=1000)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 6), min_size=8
    ),
    st.text("aaabbbc", max_size=40),
)
def test_backtracking_matches_reference_for_any_scores_and_ties(scores, word):
    scores |= {"a": 0}
    assert WordSplitter(scores).split(word) == reference_merge_pieces(word, scores)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text(st.sampled_from("  ▁\n\tetainos.1") | st.characters(codec="utf-8"))
    )
)
def test_encode_matches_library(codec, library, texts):
    ids = codec.encode_texts(pa.array(texts, pa.string()), framed=True)
    assert ids.to_pylist() == [
        library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.sampled_from([0, 1, 2, 35, 233, 154, 28705]))
    )
)
def test_decode_matches_library(codec, library, id_lists):
    texts = codec.decode_lists(pa.array(id_lists, pa.list_(pa.int32())))
    assert texts.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


def test_repeated_characters_and_concatenated_pieces_match_library(codec, library):
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(259, len(library))))
    texts = [char * size + "x" for char in " -=a." for size in range(70)]
    texts += ["".join(rng.choices(pieces, k=50)).replace("▁", "") for _ in range(300)]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_rows_and_long_texts_round_trip(spark, codec, library):
    long_text = random_sentence(random.Random(2), 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        long_text,
        long_text.replace(" ", ""),
        " " * 100_000,
    ]
    docs = with_clashing_columns(documents(spark, texts, ids=[None] * len(texts)))
    round_trip_df = docs.withColumn("ids", codec.encode("text")).withColumn(
        "back", codec.decode("ids")
    )
    actual = records(round_trip_df)
    assert [row["text"] for row in actual] == texts
    for row in actual:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["back"] == (row["text"] or "").replace("▁", " ")
        assert all(row[name] == name for name in CLASHING_NAMES)
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, codec):
    ids_df = make_df(spark, [(None,), ([None, 264, None, 264],)], "ids array<int>")
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "a a",
    ]
    with pytest.raises(IndexError):
        codec.decode_lists(pa.array([[32_000]]))


def test_rejects_non_bpe_model(tmp_path):
    # Synthetic model variant: the appended bytes set the model type to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        resolve_tokenizer_path(PIECE_TOKENIZER).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="merge-type"):
        SentencePieceCodec(path)


def test_sample_corpus_is_encoded_once_and_matches_library(
    spark, data_dir, sample_texts, library
):
    result = piece_round_trip(spark, data_dir)
    actual = index_by_key(result, "doc_id")
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("makeValid") == 1
    )
    assert actual.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(library.decode(ids).encode()).hexdigest(),
        }


def test_only_short_words_are_cached_across_batches(library, monkeypatch):
    codec = SentencePieceCodec(resolve_tokenizer_path(PIECE_TOKENIZER))
    long_word = " " + "a" * MAX_CACHED_WORD_LENGTH
    original_split = WordSplitter.split
    calls = []
    text = f"tata{long_word}"
    monkeypatch.setattr(
        WordSplitter,
        "split",
        lambda *args: calls.append(args[1]) or original_split(*args),
    )
    worker_codec = pickle.loads(pickle.dumps(codec))
    for _ in range(2):
        assert worker_codec.encode_texts(pa.array([text])).to_pylist() == [
            library.encode(text)
        ]
    assert calls == [" tata", long_word, long_word]
