"""Test resampling and check set deviation p-values against exhaustive enumeration."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from cardloom.analyses.set_norms import SCORE_COLUMN, SCORE_COMPONENTS
from cardloom.analyses.set_significance import set_outlier_significance
from cardloom.model.catalog import SourceCatalog
from cardloom.model.semantic import SET_METRICS
from cardloom.operators.resampling import resampled_sums
from tests.comparing import assert_same_rows, run_sql_definition, index_by_key
from tests.made_up import append_source_files, card, catalog, raw_set

CARDS = [
    card(
        "a",
        types=["Creature", "Artifact"],
        manaValue=1.0,
        printings=[*"ABBCEF", "unknown"],
    ),
    card(
        "b",
        types=["Instant", "Land"],
        colors=["R"],
        manaValue=0.5,
        printings=[*"CDEEG"],
    ),
    card(
        "c", types=["Sorcery"], colors=["R", "G"], manaValue=6.0, printings=[*"CEEEEFH"]
    ),
    card(
        "d", types=["Enchantment"], colors=["W"], text="a few words", printings=[*"DEP"]
    ),
    card("unprinted", manaValue=99.0),
]
SETS = [*(raw_set(code) for code in "ABCDEFGH"), raw_set("P", set_type="promo")]


@pytest.mark.parametrize("stratum_rows", [7, 1000])
def test_resampled_sums_match_mean_and_variance_of_independent_draws(
    spark, stratum_rows
):
    population = spark.range(300).selectExpr(
        "if(id < 100, 0, id % 40) AS x", "true AS one"
    )
    values = population.toPandas()["x"]
    sizes = [1, 5, 30, 10**9]
    sums = resampled_sums(population, sizes, 4100, stratum_rows=stratum_rows).toPandas()
    assert len(sums) == 4100 * len(sizes) and (sums["one"] == sums["size"]).all()
    for size, sample_sums in sums.groupby("size")["x"]:
        z_scores = (sample_sums - size * values.mean()) / math.sqrt(
            size * values.var(ddof=0)
        )
        assert abs(z_scores.mean()) < 0.06 and abs(z_scores.var() - 1) < 0.09


def exact_p_values(data_dir: str) -> dict[str, float | None]:
    features = {
        row["card_key"]: row
        for row in run_sql_definition("card_design_features", data_dir)
    }
    weights = Counter(
        row["card_key"] for row in run_sql_definition("card_printings", data_dir)
    )
    set_sizes = Counter(
        row["set_id"] for row in run_sql_definition("card_printings", data_dir)
    )
    baselines = {
        row["metric"]: row
        for row in run_sql_definition("set_metric_baseline", data_dir)
    }

    def abs_z_score(keys: tuple, metric: str) -> float:
        values = [features[key][SET_METRICS[metric]] for key in keys]
        non_null = [value for value in values if value is not None] or [math.nan]
        return (
            abs(np.mean(non_null) - baselines[metric]["mean_value"])
            / baselines[metric]["std_dev"]
        )

    def deviation_score(keys: tuple) -> float:
        return sum(
            np.mean([abs_z_score(keys, metric) for metric in metrics])
            for metrics in SCORE_COMPONENTS.values()
        )

    def multinomial_probability(keys: tuple) -> float:
        num_permutations = math.factorial(len(keys)) / math.prod(
            map(math.factorial, Counter(keys).values())
        )
        return num_permutations * math.prod(
            weights[key] / weights.total() for key in keys
        )

    return {
        row["set_id"]: (
            sum(
                multinomial_probability(keys)
                for keys in combinations_with_replacement(
                    weights, set_sizes[row["set_id"]]
                )
                if deviation_score(keys) >= row[SCORE_COLUMN] - 1e-9
            )
            if row[SCORE_COLUMN] is not None
            else None
        )
        for row in run_sql_definition("set_deviation_scores", data_dir)
    }


def test_estimates_approximate_exact_p_values_and_match_across_sessions(
    spark, harsh_spark, tmp_path
):
    data_dir = append_source_files(tmp_path, raw_cards=CARDS, raw_sets=SETS)
    actual = index_by_key(
        set_outlier_significance(SourceCatalog.read(spark, data_dir)), "set_id"
    )
    expected = exact_p_values(data_dir)
    assert actual.keys() == set("ABCDEFGH") and actual["E"]["cards"] == 8
    assert actual["G"]["chance_probability"] is expected["G"] is None
    for code in "ABCDEFH":
        tolerance = 0.002 + 0.03 * math.sqrt(abs(expected[code] * (1 - expected[code])))
        assert actual[code]["chance_probability"] == pytest.approx(
            expected[code], abs=tolerance
        )
    rerun_df = set_outlier_significance(catalog(harsh_spark, CARDS[::-1], SETS * 2))
    assert_same_rows(rerun_df, actual.values())


def test_single_set_has_null_score_and_p_value(spark):
    actual = set_outlier_significance(catalog(spark, CARDS, SETS[:1]))
    assert actual.collect() == [("A", 1, None, None)]
