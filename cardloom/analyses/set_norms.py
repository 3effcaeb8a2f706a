"""Measure how far each set's design profile deviates from the baseline across sets."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc_nulls_last, zeroifnull

from cardloom.functions.numbers import round_places, round_whole
from cardloom.model.catalog import Catalog
from cardloom.operators.aggregates import (
    deviation_parts,
    global_moments,
    total,
    z_score,
)
from cardloom.operators.joins import attach_totals, lookup_join
from cardloom.operators.neighbors import nearest_neighbors
from cardloom.operators.outliers import flag_outliers_iteratively
from cardloom.operators.trailing import trailing_moments
from cardloom.sources.scratch import materialize

TYPE_SHARES = tuple(
    f"{card_type}_type_share"
    for card_type in (
        "creature",
        "artifact",
        "enchantment",
        "instant",
        "sorcery",
        "land",
    )
)
COLOR_PROPORTIONS = (
    "colorless_proportion",
    "mono_card_proportion",
    "multi_card_proportion",
)

# The deviation score is the sum of four components, each the mean absolute z-score of its metrics.
SCORE_COMPONENTS = {
    "mana_cost_z_score": ("avg_mana_value",),
    "complexity_z_score": ("avg_complexity_score",),
    "card_types_z_score": TYPE_SHARES,
    "color_types_z_score": COLOR_PROPORTIONS,
}
METRICS = tuple(metric for metrics in SCORE_COMPONENTS.values() for metric in metrics)
SCORE_COLUMN = "set_design_deviation_score"

# Set types that introduce new designs and therefore get a release review.
REVIEWED_TYPES = ("expansion", "core")

FIVE_YEARS_IN_DAYS = 1826


@cache
def _build_score_components() -> dict[str, Column]:
    return deviation_parts(SCORE_COMPONENTS, col("norms"))


def with_baseline_stats(profiles: DataFrame) -> DataFrame:
    """Add ``norms``: each metric's unweighted mean and standard deviation across all profiles."""
    return attach_totals(profiles, global_moments(profiles, METRICS))


def score_profiles(profiles: DataFrame) -> DataFrame:
    """Add the deviation score and its components, using ``norms`` as the baseline.

    The score is null if any metric has zero variance.
    """
    return profiles.withColumns(_build_score_components()).withColumn(
        SCORE_COLUMN, total(map(col, SCORE_COMPONENTS))
    )


def with_deviation_score(profiles: DataFrame) -> DataFrame:
    """Add baseline statistics computed from the profiles and score each profile against them."""
    return score_profiles(with_baseline_stats(profiles))


def build_z_score_vectors(catalog: Catalog) -> DataFrame:
    """Return each set's ``id`` and signed z-score vector (``point``), materialized for reuse."""
    z_score_vector = array(
        *(zeroifnull(z_score(metric, col("norms"))) for metric in METRICS)
    )
    return materialize(
        with_baseline_stats(catalog.set_profiles)
        .select("set_id", z_score_vector)
        .toDF("id", "point")
    )


def expansion_set_design_profile(catalog: Catalog) -> DataFrame:
    """Return rounded design metrics for each expansion set."""
    percentages = (
        round_whole(col(proportion) * 100).alias(f"percent_{color_category}_cards")
        for proportion, color_category in zip(
            COLOR_PROPORTIONS, ("colorless", "monocolored", "multicolored")
        )
    )
    return catalog.set_profiles.where("set_type = 'expansion'").select(
        "set_name",
        "release_year",
        "paper_constructed_cards_in_set",
        round_places(col("avg_mana_value"), 2).alias("avg_mana_value"),
        round_whole(col("avg_complexity_score")).alias("avg_complexity_score"),
        *(round_places(col(share), 2).alias(share) for share in TYPE_SHARES),
        *percentages,
    )


def set_metric_baseline(catalog: Catalog) -> DataFrame:
    """Return each metric's mean and sample standard deviation across all profiled sets."""
    return (
        global_moments(catalog.set_profiles, METRICS)
        .select("norms.*")
        .unpivot([], list(METRICS), "metric", "norm")
        .selectExpr(
            "metric",
            "norm.count AS set_count",
            "norm.mean AS mean_value",
            "norm.std_dev",
        )
    )


def set_deviation_scores(catalog: Catalog) -> DataFrame:
    """Return the deviation score and its components for each profiled set."""
    return with_deviation_score(catalog.set_profiles).select(
        "set_id",
        "set_name",
        "release_year",
        "set_type",
        SCORE_COLUMN,
        *SCORE_COMPONENTS,
    )


def set_outliers(catalog: Catalog, top: int = 10) -> DataFrame:
    """Return the ``top`` expansion and core sets by descending deviation score.

    The baseline covers all sets, regardless of type.
    """
    rounded_components = {
        component: round_places(col(component), 3) for component in SCORE_COMPONENTS
    }
    return (
        set_deviation_scores(catalog)
        .where(col("set_type").isin(*REVIEWED_TYPES))
        .withColumns(
            {SCORE_COLUMN: round_places(col(SCORE_COLUMN), 2), **rounded_components}
        )
        .orderBy(desc_nulls_last(SCORE_COLUMN), "set_name", "set_id")
        .limit(top)
        .drop("set_id")
    )


def masked_set_outliers(catalog: Catalog, threshold: float = 7.0) -> DataFrame:
    """Find outliers masked by more extreme ones by iteratively removing outliers from the baseline."""
    flagged_sets = flag_outliers_iteratively(
        catalog.set_profiles.select("set_id", *METRICS), SCORE_COMPONENTS, threshold
    )
    return flagged_sets.selectExpr(
        "set_id", "removed_in AS removed_in_round", "score AS deviation_score"
    )


def trailing_set_outliers(
    catalog: Catalog, window_days: int = FIVE_YEARS_IN_DAYS
) -> DataFrame:
    """Return mana value and complexity z-scores for each expansion and core set with a release date.

    Each set's baseline is the sets released in the preceding ``window_days`` days.
    """
    score_metrics = {
        "mana_z_score": "avg_mana_value",
        "complexity_z_score": "avg_complexity_score",
    }
    dated_sets = materialize(
        catalog.set_profiles.where("release_date IS NOT NULL").select(
            "set_id", "set_type", "release_date", *score_metrics.values()
        )
    )
    trailing_stats = trailing_moments(
        dated_sets, "release_date", list(score_metrics.values()), window_days
    )
    reviewed_sets = dated_sets.where(col("set_type").isin(*REVIEWED_TYPES))
    return lookup_join(
        reviewed_sets, trailing_stats, ["release_date"], spread_by=["set_id"]
    ).select(
        "set_id",
        col("earlier_rows").alias("baseline_sets"),
        *(
            z_score(metric, col("norms")).alias(name)
            for name, metric in score_metrics.items()
        ),
    )


def similar_sets(catalog: Catalog, num_neighbors: int = 5) -> DataFrame:
    """Return each set's nearest neighbors by standardized design profile, for use in its review."""
    return nearest_neighbors(build_z_score_vectors(catalog), num_neighbors).toDF(
        "set_id", "neighbor_rank", "neighbor_id", "distance"
    )
