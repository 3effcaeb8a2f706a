"""Tests for spelling variants against an all-pairs reference. All misspellings are synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from cardloom.llm.edit_distance import edit_distance
from cardloom.llm.spelling import (
    MAX_BROADCAST_BYTES,
    accepted_edits,
    group_spellings,
    extract_words,
)
from cardloom.sources.scratch import ScratchSpace
from tests.comparing import assert_same_rows, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.made_up import make_df


def reference_variants(
    counts: dict[str, int], get_neighbours: Callable[[str], Iterable[str]]
) -> list[dict]:
    neighbours = {word: list(get_neighbours(word)) for word in counts}
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        {"word": word, "form": form, "root": find_root(word), "n": counts[word]}
        | {"n_near": len(neighbours[word]), "form_n": counts.get(form)}
        for word, form in forms.items()
    ]


def test_rare_spellings_map_to_canonical_form(spark):
    counts = {
        "Receive": 125,
        "receve": 25,
        "reveve": 5,
        "deceive": 125,
        "xeceive": 5,
        "recive": 4,
    }
    text = ", ".join(
        Counter(counts | {"short": 9, "Élégant": 5, "élégant": 24}).elements()
    )
    assert sorted(
        group_spellings(extract_words(documents(spark, [text]))).collect()
    ) == [
        ("deceive", None, "deceive", 125, 2, None),
        ("receive", None, "receive", 125, 3, None),
        ("receve", "receive", "receive", 25, 2, 125),
        ("reveve", "receve", "receive", 5, 1, 25),
        ("xeceive", "deceive", "deceive", 5, 2, 125),
        ("Élégant", None, "Élégant", 5, 1, None),
        ("élégant", None, "élégant", 24, 1, None),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 600])
def test_dense_vocabulary_grouping_matches_reference(harsh_spark, max_broadcast_bytes):
    rng = random.Random(1)
    words = (
        "".join(rng.choices("aé😀", k=rng.choice([1, 4, 5, 6, 8, 9])))
        for _ in range(700)
    )
    counts = {word: rng.choice([5, 5, 5, 24, 25, 125, 625]) for word in words}
    counts_df = make_df(
        harsh_spark, [*counts.items(), (None, 9), ("", 9)], "word string, times int"
    )
    occurrences = counts_df.select(
        explode(array_repeat("word", col("times"))).alias("word")
    )
    expected = reference_variants(
        counts,
        lambda word: (other for other in counts if edit_distance(word, other) == 1),
    )
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    actual = group_spellings(
        occurrences, min_length=0, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(actual, expected)


def test_edit_filters_produce_few_false_positives(spark):
    words = set(random_sentence(random.Random(2), 20_000).lower().split())
    vocabulary = make_df(spark, [(word, 5) for word in words], "word string, n bigint")
    with ScratchSpace(spark) as scratch:
        edits = records(accepted_edits(vocabulary, scratch, MAX_BROADCAST_BYTES))
    assert sum(row["other"] not in words for row in edits) < len(words) / 10


def test_handles_edge_case_rows_and_long_words(spark):
    long_word = (
        random_sentence(random.Random(3), 40_000).lower().replace(" ", "").rstrip(".")
    )
    shortened = long_word[:1000] + long_word[1001:]
    texts = [*EDGE_CASE_TEXTS, *[long_word] * 5, shortened] * 5
    docs = with_clashing_columns(documents(spark, texts, ids=[None, 1] * len(texts)))
    actual = group_spellings(extract_words(docs.withColumn("word", lit("clash"))))
    assert set(actual.collect()) == {
        *(
            (word, None, word, 5, 0, None)
            for word in ("spaces", "Ünïcödé", "stanbul", "a" * 3000)
        ),
        ("endoftext", None, "endoftext", 10, 0, None),
        ("startoftext", None, "startoftext", 5, 0, None),
        (long_word, None, long_word, 25, 1, None),
        (shortened, long_word, long_word, 5, 1, 25),
    }


def test_empty_table_produces_empty_result_with_expected_columns(spark):
    actual = group_spellings(extract_words(documents(spark, [])))
    assert (
        actual.collect() == []
        and actual.columns == "word form root n n_near form_n".split()
    )
