"""Check the scalable operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from cardloom.operators import overlap
from cardloom.operators.dominance import count_later_dominators
from cardloom.operators.graphs import connected_components, page_rank, resolve_roots
from cardloom.operators.joins import join_and_sort, lookup_join
from cardloom.operators.neighbors import nearest_neighbors
from cardloom.operators.outliers import flag_outliers_iteratively
from cardloom.operators.overlap import find_overlap_components, find_overlapping_groups
from cardloom.operators.profiling import profile_columns
from cardloom.operators.regression import fit_least_squares
from cardloom.operators.sequences import with_next, with_previous, with_time_buckets
from cardloom.operators.trailing import trailing_moments
from tests.comparing import assert_same_rows, index_by_key, records
from tests.made_up import START, make_df


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(harsh_spark, how):
    keys = [1] * 500 + [2, 3, None]
    facts = make_df(harsh_spark, enumerate(keys), "id int, key int")
    lookup = make_df(
        harsh_spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key int, tag string"
    )
    salted = lookup_join(facts, lookup, ["key"], ["id"], how)
    assert_same_rows(salted, facts.join(lookup, "key", how))


def test_resolve_roots_handles_long_chains_orphans_and_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(66)]
    edges = [
        *chain,
        (100, 999),
        (101, 100),
        (200, 200),
        (201, 202),
        (202, 201),
        (203, 202),
    ]
    actual = resolve_roots(make_df(spark, edges, "node int, parent int")).collect()
    assert sorted(map(tuple, actual)) == [
        *((node, 0, node, None) for node in range(66)),
        (100, 100, 0, 999),
        (101, 100, 1, 999),
        *((node, None, None, None) for node in range(200, 204)),
    ]


def test_connected_components_of_shuffled_path_star_and_cycle(spark, dice):
    path = dice.sample(range(100), 100)
    edges = [*pairwise(path), *((299, leaf) for leaf in range(200, 299))]
    edges += [(301, 302), (302, 300), (300, 301), (301, 300)]
    actual = index_by_key(
        connected_components(make_df(spark, edges, "a int, b int")), "node", "component"
    )
    assert actual == {node: node // 100 * 100 for edge in edges for node in edge}


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_page_rank_matches_exact_solution(request, dice, session):
    spark = request.getfixturevalue(session)
    weights = np.zeros((6, 6))
    for a, b in combinations(range(6), 2):
        weights[a, b] = weights[b, a] = dice.randint(0, 9)
    edges = [(int(a), int(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    edges = make_df(spark, edges, "source int, target int, weight double")
    ranks = index_by_key(page_rank(edges, 0.85, 1e-6), "node")
    expected = np.linalg.solve(
        np.eye(6) - 0.85 * weights / weights.sum(axis=0), np.full(6, 0.15 / 6)
    )
    assert [ranks[node]["rank"] for node in range(6)] == pytest.approx(
        expected, abs=1e-6
    )
    assert [ranks[node]["links"] for node in range(6)] == (weights > 0).sum(
        axis=1
    ).tolist()


@pytest.mark.parametrize(
    ("threshold", "widespread_above"),
    [(Fraction(1, 4), 1), (Fraction(1, 4), 4), (Fraction(2, 3), 3)],
)
def test_overlapping_groups_match_brute_force_jaccard(
    spark, dice, threshold, widespread_above
):
    memberships = [
        dice.sample(range(30), dice.choice([1, 1, 2, 3, 8])) for _ in range(50)
    ]
    memberships += [list(range(40)), [1, 1, None], [], None, *[[31, 32, 33]] * 5]
    member_sets = {
        g: {m for m, groups in enumerate(memberships) if g in (groups or ())}
        for g in range(1, 40)
    }
    expected = [
        (
            a,
            b,
            len(member_sets[a]),
            len(member_sets[b]),
            len(member_sets[a] & member_sets[b]),
        )
        for a, b in combinations(member_sets, 2)
        if len(member_sets[a] & member_sets[b])
        >= threshold * len(member_sets[a] | member_sets[b])
    ]
    members = make_df(spark, enumerate(memberships), "member int, groups array<int>")
    groups = make_df(spark, zip(member_sets), "group int")
    actual = find_overlapping_groups(
        members, groups, threshold, widespread_above
    ).collect()
    assert sorted(map(tuple, actual)) == expected != []


def test_overlap_components_are_exact_with_few_candidate_pairs_for_large_clique(
    spark, dice, monkeypatch
):
    clique = list(range(100, 400))
    memberships = [dice.sample(range(40), dice.choice([1, 1, 2, 8])) for _ in range(60)]
    memberships += [clique] * 5 + [[group] for group in clique]
    members = make_df(spark, enumerate(memberships), "member int, groups array<int>")
    groups = make_df(spark, zip(range(400)), "group int")
    threshold = Fraction(1, 3)
    member_sets = {
        g: {m for m, group_ids in enumerate(memberships) if g in group_ids}
        for g in set().union(*memberships)
    }
    components = {}
    for a, b in combinations(member_sets, 2):
        if len(member_sets[a] & member_sets[b]) >= threshold * len(
            member_sets[a] | member_sets[b]
        ):
            if b not in components.get(a, ()):
                merged = components.get(a, {a}) | components.get(b, {b})
                components.update(dict.fromkeys(merged, merged))

    original_verify = overlap._verified
    candidate_dfs = []
    monkeypatch.setattr(
        overlap,
        "_verified",
        lambda *args: candidate_dfs.append(args[0]) or original_verify(*args),
    )
    actual = find_overlap_components(members, groups, threshold, widespread_above=2)
    assert index_by_key(actual, "node", "component") == {
        g: min(nodes) for g, nodes in components.items()
    }
    assert sum(df.where("group_a >= 100").count() for df in candidate_dfs) <= 2 * len(
        clique
    )


def test_column_profiles_match_hand_computed_values(harsh_spark):
    long_text, day = "é" * 70, START.date()
    rows = [
        (2**60, -0.0, "", True, day, [None], None),
        (2**60 + 1, 0.0, long_text, False, day + timedelta(1), [], None),
        (1, 1e308, long_text, False, None, None, None),
        (None, 1.5e308, long_text[1:] + "e", False, None, [1, 1, 2], None),
    ]
    ddl = "`a.b` long, x double, measure string, flag boolean, day date, list array<int>, no string"
    tables = {
        "t": make_df(harsh_spark, rows, ddl),
        "empty": make_df(harsh_spark, [], "m map<int,int>"),
    }
    assert {row[1]: row[2:] for row in profile_columns(tables).collect()} == {
        "a.b": (4, 1, 0, 3, 1, 1, 2**60, 2**60),
        "x": (4, 0, 2, 3, 2, 0, 5e307, 1.5e308),
        "measure": (4, 0, 1, 3, 2, 0, 70, 70),
        "flag": (4, 0, 3, 2, 3, 0, 0, 1),
        "day": (4, 2, 0, 2, 1, 2026, 2026, 2026),
        "list": (4, 1, 1, None, None, 0, 1, 3),
        "no": (4, 4, 0, 0, 0, None, None, None),
        "m": (0, 0, 0, None, None, None, None, None),
    }


def test_dominator_counts_with_high_cardinality_values(spark, dice):
    rows = [
        (i, i % 3 // 2, dice.randrange(5), dice.random(), dice.randrange(9), 1)
        for i in range(200)
    ]
    rows += [(200 + i, row[1], i % 5, *row[3:]) for i, row in enumerate(rows[:40])]

    def get_dominator_years(target: tuple) -> list[int]:
        later_rows = (
            row
            for row in rows
            if row[1] == target[1] and row[2] > target[2] and row[3:] != target[3:]
        )
        return [
            row[2]
            for row in later_rows
            if all(a >= b for a, b in zip(row[3:], target[3:]))
        ]

    points = make_df(
        spark, rows, "id int, team int, year bigint, x double, y int, z int"
    )
    actual = count_later_dominators(
        points, ["id"], ["team"], "year", ["x", "y", "z"]
    ).collect()
    expected = [
        (
            row[0],
            len(get_dominator_years(row)),
            min(get_dominator_years(row), default=None),
        )
        for row in rows
    ]
    assert sorted(map(tuple, actual)) == expected


def test_lead_and_lag_across_time_buckets(spark, dice):
    seconds = sorted(dice.sample(range(2000), 400))
    values = [dice.choice([None, second]) for second in seconds]
    rows = [
        (key, START + timedelta(seconds=s), v)
        for key in "ab"
        for s, v in zip(seconds, values)
    ]
    events = with_time_buckets(
        make_df(spark, rows, "key string, at timestamp, v int"), "at"
    )
    events = with_next(events, ["key"], "at", "v", "next")
    actual = records(
        with_previous(events, ["key"], "at", "v", "previous").orderBy("key", "at")
    )
    assert [row["next"] for row in actual] == [*values[1:], None] * 2
    assert [row["previous"] for row in actual] == [None, *values[:-1]] * 2


def test_time_buckets_split_event_bursts(spark):
    burst_times = [START + timedelta(microseconds=offset) for offset in range(3000)]
    sparse_times = [START + timedelta(days=offset) for offset in range(-100, 100)]
    bucketed_df = with_time_buckets(
        make_df(spark, zip(burst_times + sparse_times), "at timestamp"), "at"
    )
    buckets = [row["slot"] for row in records(bucketed_df.orderBy("at"))]
    assert buckets == sorted(buckets) and max(Counter(buckets).values()) < 100


def test_trailing_moments_are_numerically_stable_for_large_values(spark, dice):
    rows = [
        (START.date() + timedelta(dice.randrange(60)), 1e9 + dice.random())
        for _ in range(90)
    ]
    actual = trailing_moments(
        make_df(spark, rows, "at date, x double"), "at", ["x"], days=7
    )
    for row in records(actual):
        window_values = [x for day, x in rows if 1 <= (row["at"] - day).days <= 7]
        assert row["earlier_rows"] == len(window_values)
        expected = (
            pytest.approx(np.std(window_values, ddof=1), rel=1e-5)
            if len(window_values) > 1
            else None
        )
        assert row["norms"]["x"]["std_dev"] == expected


@pytest.mark.parametrize("passes_per_save", [2, 50])
def test_outlier_flagging_iterates_until_convergence(spark, passes_per_save):
    values = (
        [i % 5 for i in range(40)] + [30.0**power for power in range(1, 8)] + [None]
    )
    df = make_df(spark, enumerate(values), "id int, x double")
    actual = index_by_key(
        flag_outliers_iteratively(df, {"z": ["x"]}, 3.0, passes_per_save), "id"
    )
    removal_passes = [actual[i]["removed_in"] for i in range(48)]
    assert removal_passes == [None] * 40 + [7, 6, 5, 4, 3, 2, 1, None]
    assert actual[0]["score"] == pytest.approx(2 / np.std(values[:40], ddof=1))
    assert actual[47]["score"] is None


@pytest.mark.parametrize("count", [0, 1, 4, 6000])
def test_nearest_neighbors_with_duplicate_points(spark, count):
    points = np.random.default_rng(3).normal(size=(count, 11))
    points[: count // 3] = 0.5
    df = make_df(
        spark, zip(map(str, range(count)), points), "id string, point array<double>"
    )
    actual = records(nearest_neighbors(df, 5))
    k = max(min(5, count - 1), 0)
    distances = {
        (int(row["id"]), int(row["neighbor"])): row["distance"] for row in actual
    }
    assert len(actual) == len(distances) == count * k and all(
        a != b for a, b in distances
    )
    expected = [np.linalg.norm(points[a] - points[b]) for a, b in distances]
    assert np.allclose(list(distances.values()), expected)
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[k] for point in points
    ]
    assert sum(
        distance <= kth_distances[a] + 1e-9 for (a, _), distance in distances.items()
    ) >= 0.95 * len(distances)


def test_nearest_neighbors_are_independent_of_partitioning(spark, harsh_spark):
    points = list(
        zip(map(str, range(900)), np.random.default_rng(4).normal(size=(900, 11)))
    )
    schema = "id string, point array<double>"
    multi_partition_df, single_partition_df = (
        nearest_neighbors(
            make_df(session, points, schema).coalesce(num_partitions), 5, block_points=6
        )
        for session, num_partitions in [(spark, 8), (harsh_spark, 1)]
    )
    assert_same_rows(multi_partition_df, single_partition_df)


def test_least_squares_with_constant_and_collinear_features(spark):
    a, b, noise = np.random.default_rng(5).normal(size=(3, 50))
    features = np.column_stack([a, b, a - 2 * b, np.full(50, 0.1)])
    target = 3 * a - b + noise
    df = make_df(
        spark,
        zip(*features.T, target),
        "a double, b double, c double, d double, y double",
    )
    model = fit_least_squares(df, ["a", "b", "c", "d"], "y")
    fitted = features @ np.linalg.lstsq(features, target)[0]
    assert [row[0] for row in df.select(model.prediction()).collect()] == pytest.approx(
        fitted
    )
    assert model.rmse == pytest.approx(np.sqrt(np.mean((fitted - target) ** 2)))


def test_join_and_sort_returns_sorted_rows_with_one_shuffle(harsh_spark, dice):
    pairs = [(dice.choice([None, *range(40)]), value) for value in range(200)]
    lookup = {key: f"of {key}" for key in (None, *range(5, 50))}
    joined = join_and_sort(
        make_df(harsh_spark, pairs, "key int, value int"),
        make_df(harsh_spark, lookup.items(), "key int, detail string"),
        ["key"],
    )
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    actual = joined.collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*pair, lookup.get(pair[0])) for pair in pairs
    )
    keys = [-1 if row.key is None else row.key for row in actual]
    assert keys == sorted(keys)
