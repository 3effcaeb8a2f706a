"""Tests for SimHash candidate pair generation. All lines and typos are synthetic."""

import random
from collections import defaultdict
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from cardloom.llm.simhash import SKETCH, sketch_columns, sketch_lines
from cardloom.llm.simhash_join import BLOCKS, BlockJoin, Cell
from cardloom.sources.scratch import ScratchSpace
from tests.comparing import records
from tests.llm.made_up import (
    reference_connected_components,
    random_sentence,
    replace_random_words,
)


def random_text(rng: random.Random, length: int) -> str:
    return random_sentence(rng, length // 3 + 2).lower()[:length]


def apply_edits(
    rng: random.Random, line: str, positions, edit_templates=("{new}",)
) -> str:
    chars = list(line)
    for pos in positions:
        new_char = rng.choice(ascii_lowercase.replace(line[pos], ""))
        chars[pos] = rng.choice(edit_templates).format(new=new_char, old=line[pos])
    return "".join(chars)


# Strategies for applying a given number of edits to a line.
PERTURBATIONS = {
    "random typos": lambda rng, line, n_edits: apply_edits(
        rng, line, rng.sample(range(len(line)), n_edits), ("", "{new}", "{old}{new}")
    ),
    "evenly spaced typos": lambda rng, line, n_edits: apply_edits(
        rng, line, [(2 * i + 1) * len(line) // (2 * n_edits) for i in range(n_edits)]
    ),
    "start cut off": lambda rng, line, n_edits: line[n_edits:],
    "both ends changed": lambda rng, line, n_edits: apply_edits(
        rng, line, range(-(n_edits // 2), n_edits - n_edits // 2)
    ),
    "shifted": lambda rng, line, n_edits: line[n_edits // 2 :]
    + random_text(rng, n_edits - n_edits // 2),
}


def group_by_key(rows: list[dict]) -> list[list[int]]:
    groups = defaultdict(set)
    for row in rows:
        groups[row["key"]].add(row["number"])
    return [sorted(group) for group in groups.values()]


def find_candidate_pairs(join: BlockJoin, lines: list[str]) -> set[tuple[int, int]]:
    coarse, sketches = sketch_lines(pa.array(lines))
    pairs = set()
    for table, view in product(range(join.tables), range(2)):
        cell_ids = join.cells(coarse[:, view], table)
        global_cell = Cell(join, np.arange(len(lines)), sketches[:, view])
        global_cell.join_on_blocks(table)
        for group in group_by_key(global_cell.keys().to_pylist()):
            pairs |= {
                (a, b) for a, b in combinations(group, 2) if cell_ids[a] == cell_ids[b]
            }
    return pairs


def recall(join: BlockJoin, lines: list[str], near_duplicates: list[str]) -> float:
    expected_pairs = {(i, i + len(lines)) for i in range(len(lines))}
    return len(
        expected_pairs & find_candidate_pairs(join, lines + near_duplicates)
    ) / len(lines)


@pytest.mark.parametrize("damage", PERTURBATIONS)
@pytest.mark.parametrize("length", [7, 20, 64, 130, 600, 4000])
def test_recall_at_edit_threshold_across_line_lengths(length, damage):
    rng = random.Random(length)
    lines = [random_text(rng, length) for _ in range(300)]
    near_duplicates = [
        PERTURBATIONS[damage](rng, line, 15 * length // 100) for line in lines
    ]
    assert recall(BlockJoin(600), lines, near_duplicates) >= 0.9


@pytest.mark.parametrize("corpus_lines", [10**7, 10**9])
def test_recall_with_tables_sized_for_large_corpus(corpus_lines):
    rng = random.Random(1)
    lines = [random_text(rng, 200) for _ in range(400)]
    near_duplicates = [
        PERTURBATIONS["evenly spaced typos"](rng, line, 30) for line in lines
    ]
    assert recall(BlockJoin(corpus_lines), lines, near_duplicates) >= 0.9


@pytest.mark.parametrize(
    ("words", "changes"), [(10, 1), (20, 1), (40, 2), (100, 4), (1000, 20)]
)
def test_matches_lines_with_few_changed_words_without_false_positives(words, changes):
    rng = random.Random(3)
    lines = [random_sentence(rng, words) for _ in range(400)]
    pairs = find_candidate_pairs(
        BlockJoin(800),
        lines + [replace_random_words(rng, line, changes) for line in lines],
    )
    assert len(pairs) >= 396 and all(right - left == 400 for left, right in pairs)


def test_recall_for_repetitive_lines():
    rng = random.Random(4)
    lines = [random_text(rng, 40) * rng.randint(2, 20) for _ in range(200)]
    near_duplicates = [
        PERTURBATIONS["random typos"](rng, line, len(line) // 20) for line in lines
    ]
    assert recall(BlockJoin(400), lines, near_duplicates) >= 0.98


@pytest.mark.parametrize("damage", PERTURBATIONS)
@pytest.mark.parametrize(("phrase", "times"), [(20, 20), (40, 10), (100, 3)])
def test_recall_at_edit_threshold_for_repeated_phrases(phrase, times, damage):
    rng = random.Random(phrase)
    lines = [random_text(rng, phrase) * times for _ in range(200)]
    near_duplicates = [
        PERTURBATIONS[damage](rng, line, 15 * len(line) // 100) for line in lines
    ]
    assert recall(BlockJoin(400), lines, near_duplicates) >= 0.9


def test_sketch_columns_deduplicates_views_per_line():
    rng = random.Random(8)
    repetitive_line = random_text(rng, 40) * 10
    lines = pa.array(
        [
            random_text(rng, 400),
            repetitive_line,
            PERTURBATIONS["random typos"](rng, repetitive_line, 60),
        ]
    )
    distinct_views = [
        dict.fromkeys(view.tobytes() for view in views)
        for views in sketch_lines(lines)[1]
    ]
    assert list(map(len, distinct_views)) == [1, 1, 2]
    assert sketch_columns(lines)["sketch"].to_pylist() == list(
        map(b"".join, distinct_views)
    )
    assert sketch_columns(lines[:0])["coarse"].to_pylist() == []


def test_fingerprints_are_independent_of_batching():
    rng = random.Random(5)
    texts = [random_text(rng, rng.randint(1, 300)) for _ in range(300)]
    lines = pa.array(["a", "日本語", *texts, *(text * 3 for text in texts[:30])])
    per_line_results = zip(*(sketch_lines(lines[i : i + 1]) for i in range(len(lines))))
    for batched, unbatched in zip(sketch_lines(lines), per_line_results):
        assert batched.tobytes() == b"".join(sketch.tobytes() for sketch in unbatched)


def test_hamming_distance_below_block_count_matches_despite_dense_cluster():
    rng = np.random.default_rng(6)
    sketches = np.zeros(3000, SKETCH)
    sketches["length"], sketches["fine"] = 500, rng.integers(
        2**64, size=(3000, 8), dtype="u8"
    )
    # Create 1000 near-duplicate pairs, plus a cluster of 1000 sketches around the first pair.
    for i in range(1000, 3000):
        flip_mask = np.packbits(rng.permutation(512) < BLOCKS - 1).view("<u8")
        sketches["fine"][i] = sketches["fine"][i - 1000 if i < 2000 else 0] ^ flip_mask
    cell = Cell(BlockJoin(3000), np.arange(3000), sketches)
    cell.join_on_blocks(table=0)
    expected = [[0, 1000, *range(2000, 3000)], *([i, i + 1000] for i in range(1, 1000))]
    assert sorted(group_by_key(cell.keys().to_pylist())) == expected


def test_oversized_cell_is_split_and_emits_bounded_rows_per_line(harsh_spark):
    rng = random.Random(7)
    template = random_sentence(rng, 60)
    lines = [
        random_sentence(rng, 60) if i % 3 else replace_random_words(rng, template, 1)
        for i in range(900)
    ]
    table = pa.table({"number": range(900), **sketch_columns(pa.array(lines))})
    join = BlockJoin(900, cell_lines=50)
    with ScratchSpace(harsh_spark) as scratch:
        candidates = records(
            join.candidates(harsh_spark.createDataFrame(table).repartition(9), scratch)
        )
    edges = [
        (group[0], member) for group in group_by_key(candidates) for member in group
    ]
    assert reference_connected_components(range(900), edges) == {
        i: i if i % 3 else 0 for i in range(900)
    }
    assert (
        max(map(len, group_by_key(candidates))) <= 300
        and len(candidates) < 300 * join.tables
    )


def test_larger_corpus_adds_tables_without_adding_shuffles():
    small = BlockJoin(2 * 10**6)
    large = BlockJoin(24 * 10**6)
    assert large.tables > 3 * small.tables and large.deals <= small.deals


def test_tables_sharing_a_shuffle_match_reference_pairs(spark):
    rng = random.Random(9)
    lines = [random_text(rng, 200) for _ in range(200)]
    lines += [PERTURBATIONS["evenly spaced typos"](rng, line, 30) for line in lines]
    table = pa.table({"number": range(400), **sketch_columns(pa.array(lines))})
    join = BlockJoin(400, cell_lines=12)
    with ScratchSpace(spark) as scratch:
        candidates = records(
            join.candidates(spark.createDataFrame(table).repartition(3), scratch)
        )
    pairs = set(map(tuple, group_by_key(candidates)))
    assert join.tables_per_deal > 1 and len(pairs) >= 180
    assert pairs == find_candidate_pairs(join, lines)
