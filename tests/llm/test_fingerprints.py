"""Tests for content-defined chunking and fingerprint containment."""

import random

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm.fingerprints import (
    GEAR_TABLE,
    ChunkingConfig,
    containment,
    fingerprint,
    fingerprint_to_hex,
)
from tests.comparing import assert_same_rows, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.made_up import make_df


def plain_fingerprint(text: str | None) -> list[int]:
    """Compute a reference fingerprint byte by byte, using the default chunking parameters."""
    data = (text or "").encode()
    chunks = set()
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        length = end - start
        is_boundary = length >= 16 and rolling_hash < (2**9 if length < 64 else 2**11)
        if is_boundary or length == 512 or end == len(data):
            chunks.add(
                xxhash.xxh3_64_intdigest(data[start:end]) % 2**63 >> 16 << 16 | length
            )
            start = end
    return sorted(chunks)


def compute_containment(spark, *pairs) -> list[float]:
    df = make_df(spark, pairs, "part string, whole string")
    return [
        row[0]
        for row in df.select(containment(*map(fingerprint, df.columns))).collect()
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.builds(lambda text, repeats: text * repeats, st.text(), st.integers(1, 40))
    )
)
def test_batched_texts_are_chunked_independently(texts):
    actual = ChunkingConfig().fingerprints(pa.array(texts, pa.string()))
    assert actual.to_pylist() == list(map(plain_fingerprint, texts))


def test_edge_case_and_very_long_texts_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, random_sentence(random.Random(1), 100_000), "one"]
    actual = (
        documents(spark, texts)
        .select(fingerprint_to_hex(fingerprint("text")))
        .collect()
    )
    assert actual == [
        ("".join(f"{chunk:016x}" for chunk in plain_fingerprint(text)),)
        for text in texts
    ]
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_preserves_duplicate_rows_and_clashing_columns(spark):
    text = random_sentence(random.Random(3), 200)
    docs = with_clashing_columns(documents(spark, [text, text, None], ids=[1, 1, None]))
    expected = [
        row | {"chunks": plain_fingerprint(row["text"])} for row in records(docs)
    ]
    assert_same_rows(docs.withColumn("chunks", fingerprint("text")), expected)


def test_containment_is_shift_resistant_and_length_weighted(spark):
    rng = random.Random(2)
    text = random_sentence(rng, 2000)
    other = random_sentence(rng, 6000)
    shifted, subset, superset, disjoint = compute_containment(
        spark,
        (text, f"x{text}"),
        (text, other + text),
        (other + text, text),
        (text, other),
    )
    assert shifted > 0.97 and subset > 0.97 and disjoint == 0
    assert superset == pytest.approx(0.25, abs=0.02)


def test_empty_text_matches_only_empty_text(spark):
    assert compute_containment(
        spark, (None, ""), ("", "a"), ("a", None), ("a", "a")
    ) == [1, 0, 0, 1]


def test_rejects_invalid_chunk_lengths():
    with pytest.raises(ValueError, match="must rise"):
        ChunkingConfig(shortest=4)
