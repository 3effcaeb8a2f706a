"""Tests for fuzzy line deduplication against an all-pairs reference, using synthetic typos."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm.edit_distance import edit_distance, is_within_edit_distance
from cardloom.llm.line_dedup import dedup_lines, normalize_lines
from cardloom.llm.queries import deduplicated_lines
from tests.comparing import index_by_key, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    CLASHING_NAMES,
    documents,
    reference_connected_components,
    random_sentence,
    replace_random_words,
    with_clashing_columns,
)


def table_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def add_typos(rng: random.Random, line: str, n_typos: int) -> str:
    chars = list(line)
    for i in rng.sample(range(len(chars)), n_typos):
        chars[i] = rng.choice(["", "z", chars[i] + "z"])
    return "".join(chars)


def reference_dedup(texts: list[str | None]) -> dict[int, str]:
    doc_lines = [(text or "").split("\n") for text in texts]
    positions = [
        (doc_id, i) for doc_id, lines in enumerate(doc_lines) for i in range(len(lines))
    ]
    normalized = normalize_lines(
        pa.array([doc_lines[doc_id][i] for doc_id, i in positions])
    )
    edges = [
        (left_pos, right_pos)
        for (left_pos, left), (right_pos, right) in combinations(
            zip(positions, normalized.to_pylist()), 2
        )
        if left
        and 100 * abs(len(left) - len(right)) <= 15 * max(len(left), len(right))
        and (
            left == right
            or 100 * edit_distance(left, right) <= 15 * max(len(left), len(right))
        )
    ]
    first_pos = reference_connected_components(positions, edges)
    return {
        doc_id: "\n".join(
            line for i, line in enumerate(lines) if first_pos[doc_id, i] == (doc_id, i)
        )
        for doc_id, lines in enumerate(doc_lines)
    }


@settings(deadline=None, max_examples=300)
@given(st.text("ab😀", max_size=30), st.text("ab😀", max_size=30))
def test_bit_vector_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == table_distance(left, right)


def test_threshold_check_agrees_with_exact_edit_distance():
    rng = random.Random(1)
    for _ in range(60):
        line = random_sentence(rng, rng.randint(8, 150))
        edited_line = replace_random_words(rng, line, rng.randint(1, 8))
        distance = edit_distance(line, edited_line)
        assert is_within_edit_distance(line, edited_line, distance)
        assert not is_within_edit_distance(line, edited_line, distance - 1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.sampled_from(" .,a") | st.characters(codec="utf-8"), max_size=12)
    )
)
def test_normalization_lowercases_and_collapses_separators(lines):
    lines = pa.array(lines, pa.string())
    collapsed = pc.replace_substring_regex(
        pc.utf8_lower(lines), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    assert normalize_lines(lines) == pc.ascii_trim(collapsed, " ")


def test_keeps_first_occurrence_verbatim(spark):
    notice = "Subscribe to our newsletter and get the latest stories from our writers every week"
    chinese = "本网站使用浏览记录来改善您的体验并提供个性化内容和广告服务"
    texts = {
        7: f"{notice.upper()}!\nOwn words.\n\n---\nOwn  words\n{chinese[:-2]}",
        3: f"First.\n{notice}.\r\n---\n{chinese}",
        9: notice.replace("stories", "storeis"),
    }
    actual = dedup_lines(documents(spark, texts.values(), texts)).drop(
        "lang", "source", "n_chars"
    )
    assert sorted(actual.collect()) == [
        (3, texts[3], 4, 0),
        (7, "Own words.\n\n---", 6, 3),
        (9, "", 1, 1),
    ]


def test_small_blocks_match_reference(harsh_spark):
    rng = random.Random(4)
    frequent_line = random_sentence(rng, 8)
    template = random_sentence(rng, 18)
    chain = [random_sentence(rng, 25)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    lines = [
        *[frequent_line] * 150,
        *(replace_random_words(rng, template, rng.randint(1, 4)) for _ in range(220)),
        *(random_sentence(rng, 12) for _ in range(50)),
        *chain,
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)),
    ]
    actual = dedup_lines(documents(harsh_spark, texts), block_items=16)
    assert index_by_key(actual, "doc_id", "text") == reference_dedup(texts)


def test_long_lines_with_many_edits_match_reference(spark):
    rng, texts = random.Random(6), []
    for n_words, n_changes in [
        (100, 12),
        (200, 10),
        (300, 15),
        (1000, 20),
        (1000, 120),
    ] * 3:
        line = random_sentence(rng, n_words)
        texts += [line, replace_random_words(rng, line, n_changes)]
    for n_words in (15, 30, 100, 400) * 3:
        line = random_sentence(rng, n_words)
        texts += [line, add_typos(rng, line, len(line) // 8), line[len(line) // 8 :]]
    expected = reference_dedup(texts)
    assert sum(map(bool, expected.values())) == 27
    assert (
        index_by_key(dedup_lines(documents(spark, texts)), "doc_id", "text") == expected
    )


def test_short_lines_with_one_typo_match_reference(spark):
    rng = random.Random(7)
    texts = ["All rights reserved", "All rights reservd"]
    for n_words in [2, 3, 4, 5, 6] * 30:
        line = random_sentence(rng, n_words)
        texts += [line, add_typos(rng, line, 1)]
    expected = reference_dedup(texts)
    assert expected[1] == "" and sum(map(bool, expected.values())) < 160
    assert (
        index_by_key(dedup_lines(documents(spark, texts)), "doc_id", "text") == expected
    )


def test_lines_with_repeated_phrases_match_reference(spark):
    rng = random.Random(9)
    lines = [f"{random_sentence(rng, 7)} " * rng.randint(4, 9) for _ in range(20)]
    # The last line has enough near duplicates to trigger the fingerprint check in their tile.
    source_lines = [*lines, *lines[-1:] * 7]
    texts = [*lines, *(add_typos(rng, line, len(line) // 8) for line in source_lines)]
    expected = reference_dedup(texts)
    assert sum(map(bool, expected.values())) == len(lines)
    assert (
        index_by_key(dedup_lines(documents(spark, texts)), "doc_id", "text") == expected
    )


def test_handles_edge_case_rows_and_very_long_lines(spark):
    rng = random.Random(5)
    long_line = random_sentence(rng, 80_000)
    many_lines = "\n".join(f"{i:x}" for i in range(4096, 30_000))
    texts = [
        "a\nb",
        "a\nb",
        "b\nc",
        "c",
        None,
        long_line,
        replace_random_words(rng, long_line, 2),
        many_lines,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, ids=[1, 1, 2, None, 2, 5, 6, 7])
    )
    actual = records(dedup_lines(docs))
    assert {(row["doc_id"], row["text"], row["n_removed"]) for row in actual} == {
        (1, "a\nb", 0),
        (2, "", 2),
        (None, "c", 0),
        (2, "", 0),
        (5, long_line, 0),
        (6, "", 1),
        (7, many_lines, 0),
    }
    assert len(actual) == 7
    assert all(
        row[name] == name
        for row in actual
        for name in set(CLASHING_NAMES) - {"n_removed"}
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_applies_similarity_threshold_to_very_long_lines(spark):
    lines = [
        random_sentence(random.Random(seed), 5000).replace(" ", "") for seed in (8, 9)
    ]
    similar, dissimilar = (
        "".join("z" if i % period == 0 else char for i, char in enumerate(line))
        for line, period in zip(lines, (7, 6))
    )
    actual = index_by_key(
        dedup_lines(documents(spark, [*lines, similar, dissimilar])),
        "doc_id",
        "n_removed",
    )
    assert actual == {0: 0, 1: 0, 2: 1, 3: 0}


def find_similar_pairs(lines: list[str]) -> list[tuple[str, str]]:
    """Return all pairs of lines with an edit similarity of at least 0.85.

    A trigram count filter prunes most candidates, since an edit affects at most three trigrams.
    """
    lines = sorted(lines, key=len)
    trigram_counts = np.zeros((len(lines), 2048), np.int16)
    for counts, line in zip(trigram_counts, lines):
        np.add.at(counts, [hash(line[i : i + 3]) % 2048 for i in range(len(line))], 1)
    lengths = np.array(list(map(len, lines)))
    pairs = []
    for index, line in enumerate(lines):
        max_edits = 15 * len(line) // 100
        start = lengths.searchsorted(len(line) - max_edits)
        n_missing = np.maximum(
            trigram_counts[index] - trigram_counts[start:index], 0
        ).sum(axis=1)
        candidates = (
            lines[start + i] for i in np.flatnonzero(n_missing <= 3 * max_edits)
        )
        pairs += [
            (line, other)
            for other in candidates
            if edit_distance(line, other) <= max_edits
        ]
    return pairs


def test_sample_corpus_matches_reference_within_recall_tolerance(
    spark, data_dir, sample_texts
):
    doc_lines = [
        (doc_id, line)
        for doc_id, text in sorted(sample_texts.items())
        for line in text.split("\n")
    ]
    normalized = normalize_lines(pa.array([line for _, line in doc_lines])).to_pylist()
    distinct = set(filter(None, normalized))
    component_by_line = reference_connected_components(
        distinct, find_similar_pairs(list(distinct))
    )
    seen = set()
    expected = {doc_id: [] for doc_id in sample_texts}
    for (doc_id, line), normalized_line in zip(doc_lines, normalized):
        if not normalized_line or component_by_line[normalized_line] not in seen:
            expected[doc_id].append(line)
            seen.add(component_by_line.get(normalized_line))

    actual = index_by_key(deduplicated_lines(spark, data_dir), "doc_id")
    assert all(
        set(expected[key]) <= set(actual[key]["text"].split("\n")) for key in expected
    )
    n_retained = sum(row["n_lines"] - row["n_removed"] for row in actual.values())
    n_near_duplicates = len(distinct - seen)
    n_missed = n_retained - sum(map(len, expected.values()))
    assert n_near_duplicates > 100 and 0 <= n_missed <= n_near_duplicates / 100
