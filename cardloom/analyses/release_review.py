"""Classification of outlier sets as deliberate themes or unplanned drift.

Design intent is not recorded, so it is inferred. A theme requires a metric that deviates strongly,
affects many of the set's cards, and differs from other sets in the same era. A set that fails any
of these three criteria is classified as drift.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    signum,
    sqrt,
    struct,
    when,
)

from cardloom.analyses.set_norms import (
    METRICS,
    REVIEWED_TYPES,
    SCORE_COLUMN,
    with_deviation_score,
)
from cardloom.functions.numbers import safe_ratio
from cardloom.model.catalog import Catalog
from cardloom.model.eras import release_period
from cardloom.operators.aggregates import (
    global_moments,
    moments,
    alias_columns,
    top_n_per_group,
)
from cardloom.operators.joins import attach_totals
from cardloom.sources.scratch import ScratchSpace

# A set is an outlier if its deviation score is in the top N or meets the threshold.
TOP_OUTLIERS = 10
OUTLIER_SCORE_THRESHOLD = 5.0

# Theme criteria: a minimum card count and three z-score thresholds.
MIN_CARDS = 10
METRIC_Z_THRESHOLD = 2.5
ERA_Z_THRESHOLD = 2.0
# Each set is tested on its most extreme metric in either direction, so the breadth threshold is
# two-sided and Bonferroni-corrected for a 0.1% false positive rate on randomly sampled sets.
BREADTH_Z_THRESHOLD = NormalDist().inv_cdf(1 - 0.001 / (2 * len(METRICS)))

# A comparison requires at least MIN_PEERS other sets. To handle near-identical peers, their
# standard deviation is floored at MIN_STDDEV times the standard deviation of all sets.
MIN_PEERS = 2
MIN_STDDEV = 0.1

# A single card can skew these means, so their breadth is the share of cards above the global mean.
_CARD_VALUE_COLUMNS = {
    "avg_mana_value": "mana_value",
    "avg_complexity_score": "design_complexity_score",
}
_SHARE_COLUMNS = {
    metric: f"above_{metric}" if metric in _CARD_VALUE_COLUMNS else metric
    for metric in METRICS
}

_OUTPUT_COLUMNS = ("set_id", "set_name", "release_year", "set_type", SCORE_COLUMN)


def set_theme_or_drift(catalog: Catalog) -> DataFrame:
    """Classify each outlier among the expansion and core sets by its most extreme metric.

    ``verdict`` is theme, drift or inconclusive, and ``reason`` explains it. Z-scores are signed:
    ``metric_z_score`` compares the set with all other sets, ``era_z_score`` with others in its era,
    and ``breadth_z_score`` compares its share of contributing cards with a random sample. Sets
    with no release date or too few peers in their era are inconclusive.
    """
    scratch = ScratchSpace(catalog.sets.sparkSession)
    sets_df = scratch.save(
        with_deviation_score(catalog.set_profiles).select(
            *_OUTPUT_COLUMNS,
            col("paper_constructed_cards_in_set").alias("cards"),
            when(isnotnull("release_year"), release_period("release_year")).alias(
                "era"
            ),
            *METRICS,
        )
    )
    metrics_df = scratch.save(_compute_set_metrics(catalog, sets_df))
    # Small enough to broadcast: one row per metric and one per (metric, era), respectively.
    global_stats_df = metrics_df.groupBy("metric").agg(
        moments(["value", "share"]).alias("usual")
    )
    era_stats_df = metrics_df.groupBy("metric", "era").agg(
        moments(["value"]).alias("in_era")
    )

    candidates_df = sets_df.where(col("set_type").isin(*REVIEWED_TYPES)).select(
        *_OUTPUT_COLUMNS, "cards"
    )
    top_sets_df = candidates_df.orderBy(desc_nulls_last(SCORE_COLUMN)).limit(
        TOP_OUTLIERS
    )
    outliers_df = candidates_df.where(
        col(SCORE_COLUMN)
        >= least(
            top_sets_df.agg(F.min(SCORE_COLUMN)).scalar(), lit(OUTLIER_SCORE_THRESHOLD)
        )
    )
    z_scores_df = (
        outliers_df.join(metrics_df, "set_id")
        .join(broadcast(global_stats_df), "metric")
        .join(broadcast(era_stats_df), ["metric", "era"], "left")
        .select(
            *_OUTPUT_COLUMNS,
            "cards",
            col("metric").alias("leading_metric"),
            *alias_columns(_build_evidence_columns()),
        )
    )
    order_by = [F.abs("metric_z_score").desc(), asc("leading_metric")]
    top_metric_df = top_n_per_group(
        z_scores_df, ["set_id"], order_by, keep=1, rank="rank"
    ).drop("rank")
    return top_metric_df.select("*", inline(array(_classify_outlier())))


def _compute_set_metrics(catalog: Catalog, sets_df: DataFrame) -> DataFrame:
    """Return one row per set and metric with its ``value`` and ``share`` of contributing cards."""
    cards_df = catalog.designs.select("printings", *_CARD_VALUE_COLUMNS.values())
    above_mean_aggs = (
        expr(f"avg(int({value_col} > norms.{metric}.mean)) AS {_SHARE_COLUMNS[metric]}")
        for metric, value_col in _CARD_VALUE_COLUMNS.items()
    )
    shares_df = (
        attach_totals(cards_df, global_moments(sets_df, _CARD_VALUE_COLUMNS))
        .withColumn("set_id", explode("printings"))
        .groupBy("set_id")
        .agg(*above_mean_aggs)
    )
    stack_args = ", ".join(
        f"'{metric}', {metric}, {share_col}"
        for metric, share_col in _SHARE_COLUMNS.items()
    )
    return sets_df.join(shares_df, "set_id").selectExpr(
        "set_id",
        "era",
        f"stack({len(_SHARE_COLUMNS)}, {stack_args}) AS (metric, value, share)",
    )


def _leave_one_out_z_score(stats_col: str) -> Column:
    """Compute a set's leave-one-out z-score from group moments that include the set."""
    count, mean, stddev = (
        col(f"{stats_col}.value.{name}") for name in ("count", "mean", "std_dev")
    )
    peer_mean_diff = (col("value") - mean) * count / (count - 1)
    sum_squares = (count - 1) * stddev * stddev - (col("value") - mean) * peer_mean_diff
    variance = greatest(
        sum_squares / (count - 2), (MIN_STDDEV * col("usual.value.std_dev")) ** 2
    )
    return when(count > MIN_PEERS, safe_ratio(peer_mean_diff, sqrt(variance)))


def _build_evidence_columns() -> dict[str, Column]:
    baseline_share = col("usual.share.mean")
    standard_error = sqrt(baseline_share * (1 - baseline_share) / col("cards"))
    return {
        "metric_z_score": _leave_one_out_z_score("usual"),
        "era_z_score": _leave_one_out_z_score("in_era"),
        "breadth_z_score": safe_ratio(col("share") - baseline_share, standard_error),
    }


def _classify_outlier() -> Column:
    def build_result(verdict: str, reason: str) -> Column:
        return struct(lit(verdict).alias("verdict"), lit(reason).alias("reason"))

    def is_below_threshold(z_score_col: str, threshold: float) -> Column:
        return signum("metric_z_score") * col(z_score_col) < threshold

    return (
        when(col("cards") < MIN_CARDS, build_result("inconclusive", "too_few_cards"))
        .when(isnull("release_year"), build_result("inconclusive", "undated"))
        .when(
            expr("era_z_score + breadth_z_score IS NULL"),
            build_result("inconclusive", "no_peers"),
        )
        .when(
            is_below_threshold("metric_z_score", METRIC_Z_THRESHOLD),
            build_result("drift", "no_marked_trait"),
        )
        .when(
            is_below_threshold("breadth_z_score", BREADTH_Z_THRESHOLD),
            build_result("drift", "carried_by_few_cards"),
        )
        .when(
            is_below_threshold("era_z_score", ERA_Z_THRESHOLD),
            build_result("drift", "follows_its_era"),
        )
        .otherwise(build_result("theme", "marked_broad_and_distinct"))
    )
