"""Test whether a set's deviation from the baseline is significant given its size.

Smaller sets have higher sampling variance in their means. Each set is therefore compared with
simulated sets of the same size, sampled from all printings and scored against the same baseline.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    sort_array,
    try_divide,
    when,
)

from cardloom.analyses.set_norms import (
    METRICS,
    REVIEWED_TYPES,
    SCORE_COLUMN,
    score_profiles,
    with_baseline_stats,
)
from cardloom.model.catalog import Catalog
from cardloom.model.semantic import SET_METRICS
from cardloom.operators.joins import attach_totals, explode_join, lookup_join
from cardloom.operators.resampling import count_at_least, resampled_sums
from cardloom.sources.scratch import materialize

NUM_REPLICATES = 12_800
# Treat scores that differ only by floating-point error as equal.
_TOLERANCE = 1e-9


def set_outlier_significance(
    catalog: Catalog, num_replicates: int = NUM_REPLICATES, seed: int = 0
) -> DataFrame:
    """Estimate a Monte Carlo p-value for each expansion and core set's deviation score.

    ``chance_probability`` is the fraction of simulated sets that score at least as high. Its
    standard error is at most ``0.5 / sqrt(num_replicates)``, and it is null if the score is null.
    Sets of the same size share replicates, so among them a higher score never has a higher p-value.
    """
    profiles = score_profiles(with_baseline_stats(catalog.set_profiles))
    reviewed_sets = materialize(
        profiles.where(col("set_type").isin(*REVIEWED_TYPES)).selectExpr(
            "set_id", "paper_constructed_cards_in_set AS cards", SCORE_COLUMN, "norms"
        )
    )
    # Safe to collect: there are fewer than sqrt(2 * number of printings) distinct sizes.
    set_sizes = (
        reviewed_sets.dropna(subset=SCORE_COLUMN)
        .select("cards")
        .distinct()
        .toArrow()["cards"]
        .to_pylist()
    )
    simulated_profiles = _simulate_set_profiles(
        catalog, set_sizes, num_replicates, seed
    )
    scores_by_size = materialize(
        score_profiles(
            attach_totals(simulated_profiles, reviewed_sets.select("norms").limit(1))
        )
        .groupBy("cards")
        .agg(sort_array(collect_list(SCORE_COLUMN), asc=False).alias("chance_scores"))
    )
    exceedance_count = count_at_least(
        col("chance_scores"), col(SCORE_COLUMN) - _TOLERANCE, num_replicates
    )
    p_value = when(col(SCORE_COLUMN).isNotNull(), exceedance_count / num_replicates)
    return lookup_join(
        reviewed_sets.drop("norms"), scores_by_size, ["cards"], ["set_id"], "left"
    ).select("set_id", "cards", SCORE_COLUMN, p_value.alias("chance_probability"))


def _simulate_set_profiles(
    catalog: Catalog, set_sizes: list[int], num_replicates: int, seed: int
) -> DataFrame:
    """Simulate ``num_replicates`` sets of each size and return their size (``cards``) and metrics."""
    metric_columns = {metric: SET_METRICS[metric] for metric in METRICS}
    cards = catalog.designs.select("card_key", "printings", *metric_columns.values())
    printings = explode_join(
        cards, ["card_key"], "printings", catalog.sets.select("id"), "id"
    )
    population = printings.select(
        *metric_columns.values(), isnotnull("mana_value").alias("costed")
    )
    means = (
        try_divide(column, "costed" if column == "mana_value" else "size").alias(metric)
        for metric, column in metric_columns.items()
    )
    sums = resampled_sums(population, set_sizes, num_replicates, seed)
    return sums.select(col("size").alias("cards"), *means)
