"""Tests for resampling sources to target mixture weights."""

import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import length, lit

from cardloom.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from cardloom.llm.queries import source_mix
from tests.comparing import assert_same_rows, index_by_key, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    CLASHING_NAMES,
    documents,
    with_clashing_columns,
)
from tests.made_up import make_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_source_documents(spark, counts: dict):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    return make_df(spark, rows, "doc_id bigint, text string, source string")


def weights(spark, **by_source):
    return make_df(spark, by_source.items(), "source string, weight double")


def test_cyclic_weights_follow_code_point_order_with_nulls_last(harsh_spark):
    sources = ["", "B", "a", "a10", "a2", "é", "￿", "😀", None]
    weights_df = assign_cyclic_weights(
        make_source_documents(harsh_spark, dict.fromkeys(sources[::-1], 2)), (1, 2, 3)
    )
    assert index_by_key(weights_df, "source", "weight") == dict(
        zip(sources, [1.0, 2.0, 3.0] * 3)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1000 words, c is allocated 500 but capped at 30. Then b is allocated 646 but capped at 450.
    docs = make_source_documents(spark, {"a": 84, "b": 15, "c": 1})
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    per_source = (
        plan.select("source", "source_size", "target", "rate").distinct().collect()
    )
    assert sorted(per_source) == [
        ("a", 840, 520, 520 / 840),
        ("b", 150, 450, 3),
        ("c", 10, 30, 3),
    ]
    assert plan.where("source <> 'a'").select("copies").distinct().collect() == [(3,)]


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark, harsh_spark):
    counts = {"hot": 6000, "rare": 2000}
    plan = plan_mix(
        make_source_documents(spark, counts), weights(spark, hot=7.0, rare=9.0)
    )
    copies = Counter((row["source"], row["copies"]) for row in records(plan))
    assert copies.keys() == {("hot", 0), ("hot", 1), ("rare", 2), ("rare", 3)}
    assert copies["hot", 1] == pytest.approx(3500, abs=150)
    assert copies["rare", 3] == pytest.approx(500, abs=80)
    repartitioned_df = make_source_documents(harsh_spark, counts).repartition(5)
    assert_same_rows(
        plan_mix(repartitioned_df, weights(harsh_spark, hot=7.0, rare=9.0)), plan
    )


def test_mix_numbers_copies_and_excludes_unweighted_sources(spark):
    docs = make_source_documents(spark, {"a": 1, "zero": 1, "unlisted": 5})
    mixed_df = mix_sources(
        docs, weights(spark, a=1.0, zero=0.0, absent=9.0), size=length("text")
    )
    assert sorted(mixed_df.select("source", "copy").collect()) == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
    ]


def test_plan_preserves_edge_case_rows_and_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "one"]
    ids = [None, None, *range(len(EDGE_CASE_TEXTS) - 2), 2]
    docs = documents(spark, texts, ids).withColumn("source", lit(None).cast("string"))
    plan = records(
        plan_mix(with_clashing_columns(docs), assign_cyclic_weights(docs, (1, 2)))
    )
    assert len(plan) == len(texts)
    for row in plan:
        assert (row["size"], row["copies"]) == (len(WORD.findall(row["text"] or "")), 1)
        assert all(
            row[name] == name
            for name in set(CLASHING_NAMES) - {"size", "rate", "copies"}
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).count() == 0


def test_sample_corpus_word_budget_is_fully_allocated(spark, data_dir, sample_texts):
    mix = index_by_key(source_mix(spark, data_dir), "doc_id")
    sizes = {doc_id: len(WORD.findall(text)) for doc_id, text in sample_texts.items()}
    assert {doc_id: row["size"] for doc_id, row in mix.items()} == sizes
    targets = {row["source"]: row["target"] for row in mix.values()}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sum(row["taken"] for row in mix.values()) == pytest.approx(
        sum(sizes.values()), rel=0.1
    )
    assert all(row["taken"] <= 3 * row["size"] for row in mix.values())


def test_targets_and_sampling_match_reference(spark, data_dir, sample_documents):
    sizes = Counter()
    for row in sample_documents:
        sizes[row["source"]] += len(WORD.findall(row["text"]))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    targets, remaining_budget = {}, sizes.total()
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        remaining_weight = sum(
            weight for other, weight in weights.items() if other not in targets
        )
        targets[source] = min(
            3 * sizes[source], remaining_budget * weights[source] / remaining_weight
        )
        remaining_budget -= targets[source]

    mix = index_by_key(source_mix(spark, data_dir), "doc_id")
    for row in sample_documents:
        source, row_hash = row["source"], 42
        for field in (
            struct.pack("<i", 0),
            struct.pack("<q", row["doc_id"]),
            row["text"].encode(),
        ):
            row_hash = xxhash.xxh64_intdigest(field, row_hash)
        base_copies, fraction = divmod(targets[source] / sizes[source], 1)
        sampled_words = (base_copies + (row_hash / 2**64 < fraction)) * len(
            WORD.findall(row["text"])
        )
        actual = [
            mix[row["doc_id"]][name] for name in ("source_size", "target", "taken")
        ]
        assert actual == [sizes[source], pytest.approx(targets[source]), sampled_words]
