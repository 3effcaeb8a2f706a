"""Tests for the n-gram Jaccard join against a brute-force, all-pairs reference."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from cardloom.llm.jaccard_join import (
    BLOCK_NGRAMS,
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from cardloom.llm.queries import near_duplicate_classes
from tests.comparing import assert_same_rows, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    CLASHING_NAMES,
    documents,
    reference_connected_components,
    random_sentence,
    replace_random_words,
    with_clashing_columns,
)


def reference_jaccard_join(texts: dict) -> list[dict]:
    def extract_ngrams(text: str | None) -> frozenset:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return frozenset(
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )

    ngrams = {doc_id: extract_ngrams(text) for doc_id, text in texts.items()}
    neighbors = defaultdict(list)
    for (left_id, left), (right_id, right) in combinations(ngrams.items(), 2):
        overlap = 5 * min(len(left), len(right)) >= 4 * len(max(left, right, key=len))
        overlap = overlap and len(left & right)
        if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
            neighbors[left_id].append(right_id)
            neighbors[right_id].append(left_id)
    class_ids = reference_connected_components(
        texts, [(src, dst) for src in neighbors for dst in neighbors[src]]
    )
    return [
        {
            "doc_id": doc_id,
            "class_id": class_ids[doc_id],
            "n_links": len(neighbors[doc_id]),
            "n_copies": sum(
                ngrams[neighbor] == ngrams[doc_id] for neighbor in neighbors[doc_id]
            ),
        }
        for doc_id in texts
    ]


@pytest.fixture(scope="module")
def tangled_texts():
    """Generate exact and near duplicates, a long edit chain, shared-prefix texts and edge cases."""
    rng = random.Random(5)
    base_text = random_sentence(rng, 140)
    prefix = random_sentence(rng, 80)
    chain = [random_sentence(rng, 100)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 1))
    words = [f"w{i}" for i in range(15)]
    texts = [
        *[base_text, base_text.upper()] * 80,
        *(replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(90)),
        *(f"{prefix} {random_sentence(rng, rng.randint(5, 30))}" for _ in range(40)),
        *chain,
        *(" ".join(words[:end]) for end in (11, 12, 14)),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_banding_uses_longest_bands_that_meet_target_recall():
    assert SimilarityConfig().banding == (31, 6)
    assert SimilarityConfig(threshold=0.5, recall=0.9, max_hashes=60).banding == (18, 3)
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(max_hashes=2).banding


def test_small_blocks_do_not_drop_or_duplicate_edges(harsh_spark, tangled_texts):
    actual = jaccard_join(
        documents(harsh_spark, tangled_texts.values()), block_items=16
    )
    assert_same_rows(actual, reference_jaccard_join(tangled_texts))


def test_keeps_first_document_per_class(harsh_spark, tangled_texts):
    docs = with_clashing_columns(documents(harsh_spark, tangled_texts.values()))
    deduplicated = records(drop_near_duplicates(docs, block_items=16))
    class_ids = {row["class_id"] for row in reference_jaccard_join(tangled_texts)}
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(class_ids)
    assert all(list(row) == docs.columns for row in deduplicated)
    assert all(row[name] == name for row in deduplicated for name in CLASHING_NAMES)


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, ["a b", "a b", "c d", "c d", "e f"], ids=[1, 1, 1, None, None]
    )
    actual = sorted(jaccard_join(docs).collect(), key=str)
    assert actual == [
        (1, 1, 0, 0),
        (1, None, 1, 1),
        (None, None, 0, 0),
        (None, None, 1, 1),
    ]
    deduplicated = drop_near_duplicates(docs).select("text", "doc_id").collect()
    assert sorted(deduplicated) == [("a b", 1), ("c d", None), ("e f", None)]


def test_preserves_edges_when_long_texts_exceed_block_size(spark):
    rng = random.Random(6)
    text = random_sentence(rng, BLOCK_NGRAMS // 3)
    texts = [
        text,
        *(
            replace_random_words(rng, text, n_changes)
            for n_changes in (1, 1000, 3000, 6000)
        ),
    ]
    expected = reference_jaccard_join(dict(enumerate(texts)))
    assert [row["class_id"] for row in expected] == [0, 0, 0, 0, 4]
    assert_same_rows(jaccard_join(documents(spark, texts)), expected)


def test_empty_input_returns_no_classes(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, data_dir, sample_texts):
    assert_same_rows(
        near_duplicate_classes(spark, data_dir), reference_jaccard_join(sample_texts)
    )
