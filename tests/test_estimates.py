"""Test results that SQL cannot express against brute-force references or held-out data."""

import hashlib
import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cardloom.analyses import queries as analyses
from cardloom.analyses.set_norms import METRICS, SCORE_COMPONENTS
from cardloom.learning import queries as learning
from cardloom.learning.archetypes import set_archetypes
from cardloom.model.vocabulary import COLOR_FLAGS
from tests.comparing import run_sql_definition, index_by_key, records
from tests.made_up import card, catalog, raw_set


@pytest.fixture(params=["messy_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(name: str, input_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_sql_definition(name, input_dir))


def profiles(input_dir: str) -> pd.DataFrame:
    return table("set_design_profile", input_dir).set_index("set_id")[list(METRICS)]


def standardize(values: pd.DataFrame) -> pd.DataFrame:
    return (values - values.mean()) / values.std()


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    eras = table("era_cards", folder).groupby("release_period")
    scores = dict(list(eras.design_complexity_score))
    actual = records(analyses.approx_complexity_quantiles(spark, folder))
    assert len(actual) == 3 * len(scores)
    for row in actual:
        era = scores[row["release_period"]]
        value = row["complexity_score"]
        rank = row["percentile"] * len(era) / 100
        tolerance = 0.002 * len(era) + 1
        assert row["cards"] == len(era) and value in era.values
        assert (
            (era < value).sum() + 1 - tolerance
            <= rank
            <= (era <= value).sum() + tolerance
        )


def test_approx_cards_in_print_is_within_five_percent(spark, folder):
    printings = [
        row
        for row in run_sql_definition("card_printings", folder)
        if row["release_date"]
    ]
    by_year = defaultdict(list)
    for row in printings:
        by_year[row["release_date"].year].append(row["card_key"])
    actual = index_by_key(analyses.approx_cards_in_print(spark, folder), "release_year")
    assert actual.keys() == by_year.keys()
    for year, row in actual.items():
        recent_keys = {
            key for y in range(year - 4, year + 1) for key in by_year.get(y, ())
        }
        assert row["printing_rows"] == len(by_year[year])
        assert row["cards_in_year"] == pytest.approx(
            len(set(by_year[year])), rel=0.05, abs=2
        )
        assert row["cards_in_five_years"] == pytest.approx(
            len(recent_keys), rel=0.05, abs=2
        )


def test_centrality_matches_exact_pagerank(spark, folder):
    actual = index_by_key(analyses.mechanic_centrality(spark, folder), "mechanic")
    weights = pd.DataFrame(0.0, list(actual), list(actual))
    for a, b, card_count, *_ in table("mechanic_pairs", folder).itertuples(index=False):
        weights.loc[a, b] = weights.loc[b, a] = card_count
    n = len(actual)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(), [0.15 / n] * n
    )
    assert [row["centrality"] for row in actual.values()] == pytest.approx(
        expected, abs=1e-10
    )
    assert [row["neighbors"] for row in actual.values()] == list((weights > 0).sum())


def test_masked_outliers_are_removed_iteratively(spark, folder):
    remaining, expected, iteration = profiles(folder), {}, 0
    while True:
        z, iteration = standardize(remaining).abs(), iteration + 1
        scores = sum(
            z[list(cols)].mean(axis=1, skipna=False)
            for cols in SCORE_COMPONENTS.values()
        )
        expected |= {
            key: (iteration if value > 7 else None, value)
            for key, value in scores.items()
        }
        if not (scores > 7).any():
            break
        remaining = remaining[~(scores > 7)]
    actual = index_by_key(analyses.masked_set_outliers(spark, folder), "set_id")
    assert actual.keys() == expected.keys()
    for key, (iteration, score) in expected.items():
        assert actual[key]["removed_in_round"] == iteration
        assert actual[key]["deviation_score"] == (
            None if np.isnan(score) else pytest.approx(score)
        )


def test_similar_sets_match_exact_nearest_neighbors(spark, folder):
    points = standardize(profiles(folder)).fillna(0)
    exact = pd.DataFrame(
        pairwise_distances(points.values, points.values), points.index, points.index
    )
    actual = records(analyses.similar_sets(spark, folder))
    assert len({(row["set_id"], row["neighbor_id"]) for row in actual}) == 5 * len(
        points
    )
    for row in actual:
        assert row["distance"] == pytest.approx(
            exact.loc[row["set_id"], row["neighbor_id"]]
        )
        assert row["distance"] == pytest.approx(
            sorted(exact[row["set_id"]])[row["neighbor_rank"]]
        )


def test_similar_sets_have_high_recall_on_large_dataset(spark, data_dir):
    large_dir = str(Path(data_dir).with_name("sf0.1"))
    points = standardize(profiles(large_dir)).fillna(0)
    knn_radius = dict(
        zip(
            points.index,
            np.sort(pairwise_distances(points.values, points.values))[:, 5],
        )
    )
    actual = records(analyses.similar_sets(spark, large_dir))
    assert len(actual) == 5 * len(points) > 5000
    assert (
        np.mean([row["distance"] <= knn_radius[row["set_id"]] + 1e-6 for row in actual])
        >= 0.95
    )


def test_archetype_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, data_dir, tmp_path
):
    actual = (
        learning.set_archetypes(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("set_id")
    )
    points = standardize(profiles(data_dir)).fillna(0).loc[actual.index]
    centroids = points.groupby(actual.archetype).mean()
    centroid_distances = pairwise_distances(points.values, centroids.values)
    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        actual.distance, centroid_distances[range(len(actual)), actual.archetype]
    )
    assert (
        actual.archetype_sets == actual.archetype.map(Counter(actual.archetype))
    ).all()
    assert (centroid_distances.argmin(axis=1) == actual.archetype).mean() >= 0.98
    saved_centroids = (
        pd.read_parquet(tmp_path / "means").set_index("archetype").sort_index()
    )
    assert np.allclose(saved_centroids[list(METRICS)], centroids)

    def kmeans_inertia(seed: int) -> float:
        centers = points.sample(6, random_state=seed).values
        for _ in range(60):
            centers = (
                points.groupby(
                    pairwise_distances(points.values, centers).argmin(axis=1)
                )
                .mean()
                .values
            )
        return (pairwise_distances(points.values, centers).min(axis=1) ** 2).sum()

    assert (actual.distance**2).sum() <= 1.2 * min(map(kmeans_inertia, range(10)))


@pytest.mark.parametrize("costs", [[1], [1, 1, 1], [1, 1, 2]])
def test_identical_sets_share_an_archetype(spark, tmp_path, costs):
    cards = [
        card(f"{i}", printings=[f"{i}"], manaValue=cost) for i, cost in enumerate(costs)
    ]
    sets = [raw_set(row["card_key"]) for row in cards]
    actual = records(
        set_archetypes(catalog(spark, cards, sets), str(tmp_path)).orderBy("set_id")
    )
    assert [row["archetype_sets"] for row in actual] == [
        costs.count(cost) for cost in costs
    ]


def test_color_predictions_match_naive_bayes_trained_on_older_cards(
    spark, folder, tmp_path
):
    traits = defaultdict(set)
    for row in run_sql_definition("stage_keywords", folder) + run_sql_definition(
        "stage_types", folder
    ):
        traits[row["card_key"]].add(
            (row.get("type_kind"), row.get("type", row.get("keyword")))
        )
    cards = table("era_cards", folder).dropna(subset=["color", "first_printing_year"])
    train_cards = cards[cards.first_printing_year < 2021]
    trait_counts = {
        color: Counter(trait for key in keys for trait in traits[key])
        for color, keys in train_cards.groupby("color").card_key
    }
    vocab = set().union(*trait_counts.values())
    priors = Counter(train_cards.color)

    actual = records(learning.predict_card_color(spark, folder, str(tmp_path)))
    assert len(actual) == len(cards) - len(train_cards)
    for row in actual:
        features = traits[row["card_key"]] & vocab
        scores = {
            color: priors[color]
            * np.prod([(n[t] + 1) / (n.total() + len(vocab)) for t in features])
            for color, n in trait_counts.items()
        }
        assert scores[row["predicted_color"]] == pytest.approx(
            max(scores.values()), rel=1e-9, abs=0
        )
        assert row["probability"] == pytest.approx(
            max(scores.values()) / sum(scores.values())
        )
    accuracy = np.mean(
        [row["predicted_color"] == row["actual_color"] for row in actual]
    )
    assert json.loads((tmp_path / "report.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_creature_cost_model_matches_least_squares_fit(spark, folder, tmp_path):
    faces = table("creature_design_features", folder).dropna(
        subset="first_printing_year"
    )
    faces = faces[~faces.has_variable_mana_cost]
    keyword_counts = faces.card_key.map(
        Counter(table("stage_keywords", folder).card_key)
    )
    color_counts = faces[list(COLOR_FLAGS)].sum(axis=1)
    stats = faces[["power", "toughness", "first_printing_year"]]
    features = np.column_stack(
        [np.ones(len(faces)), stats, color_counts, keyword_counts]
    )
    fitted = features @ np.linalg.lstsq(features, faces.mana_value)[0]
    actual = learning.creature_cost_model(spark, folder, str(tmp_path)).toPandas()
    assert len(actual) == len(faces)
    assert np.allclose(
        faces.merge(actual).expected_mana_value, fitted, rtol=0, atol=1e-8
    )
    rmse = np.sqrt(np.mean((fitted - faces.mana_value) ** 2))
    assert json.loads((tmp_path / "model.json").read_text())["rmse"] == pytest.approx(
        rmse
    )


def test_design_year_model_outperforms_linear_baseline(spark, data_dir, tmp_path):
    cards = table("card_design_features", data_dir).set_index("card_key")
    year = cards.first_printing_year
    in_holdout = np.array(
        [hashlib.sha256(key.encode()).hexdigest()[0] in "012" for key in cards.index]
    )
    train_mask = year.notna() & ~in_holdout
    test_mask = year.notna() & in_holdout
    features = cards[
        ["text_tokens", "rulings_count", "color_count", "face_count"]
    ].assign(one=1)
    baseline = features @ np.linalg.lstsq(features[train_mask], year[train_mask])[0]

    estimates_df = learning.estimate_design_year(spark, data_dir, str(tmp_path))
    estimates = pd.Series(index_by_key(estimates_df, "card_key", "estimated_year"))
    assert set(estimates.index) == set(cards.index[~train_mask])
    assert estimates.between(year[train_mask].min(), year[train_mask].max()).all()
    rmse, baseline_rmse = (
        np.sqrt(((x - year[test_mask]) ** 2).mean()) for x in (estimates, baseline)
    )
    assert rmse < baseline_rmse
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["held_out_rmse"] == pytest.approx(rmse)
