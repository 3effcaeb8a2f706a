"""Iterative outlier removal, repeated until the baseline converges."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, count, from_json, lit, transform

from cardloom.operators.aggregates import deviation_parts, moments, total
from cardloom.sources.scratch import ScratchSpace

CHECKPOINT_INTERVAL = 12


def flag_outliers_iteratively(
    df: DataFrame,
    score_components: Mapping[str, Sequence[str]],
    threshold: float,
    checkpoint_interval: int = CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Iteratively exclude rows scoring above ``threshold`` from the baseline until it converges.

    Returns every row with ``removed_in``, the 1-based iteration that excluded it (null for inliers),
    and its ``score`` in that iteration (the final one for inliers).

    Each iteration is a single aggregation with no write, because the small history of baseline
    statistics determines which rows remain. Rows are checkpointed only every ``checkpoint_interval``
    iterations, which bounds that history regardless of how long convergence takes.
    """

    def compute_score(baseline: Column) -> Column:
        return total(deviation_parts(score_components, baseline).values())

    baseline = moments(
        metric for metrics in score_components.values() for metric in metrics
    ).alias("norms")
    scores = transform("history", compute_score)
    first_exceedance = array_position(
        transform("scores", lambda score: score > threshold), True
    )
    scratch = ScratchSpace(df.sparkSession)
    remaining = scratch.save(df)
    history_type = f"array<{remaining.agg(baseline).dtypes[0][1]}>"

    def with_scores(candidates: DataFrame, history: list[dict]) -> DataFrame:
        return (
            candidates.withColumn(
                "history", from_json(lit(json.dumps(history)), history_type)
            )
            .withColumn("scores", scores)
            .withColumn("first_above", first_exceedance)
        )

    def flag_outliers(
        candidates: DataFrame, history: list[dict], iteration_offset: int
    ) -> DataFrame:
        return with_scores(candidates, history).selectExpr(
            *df.columns,
            f"nullif(first_above, 0) + {iteration_offset} AS removed_in",
            "element_at(scores, if(first_above = 0, -1, int(first_above))) AS score",
        )

    history, outlier_dfs, previous_count = [], [], None
    while True:
        inliers = with_scores(remaining, history).where("first_above = 0")
        summary = (
            inliers.agg(count("*").alias("rows"), baseline)
            .first()
            .asDict(recursive=True)
        )
        iteration_offset = len(outlier_dfs) * checkpoint_interval
        if summary["rows"] == previous_count:
            return reduce(
                DataFrame.union,
                outlier_dfs,
                flag_outliers(remaining, history, iteration_offset),
            )
        if len(history) == checkpoint_interval:
            checkpoint = scratch.save(
                flag_outliers(remaining, history, iteration_offset)
            )
            outlier_dfs.append(checkpoint.where("removed_in IS NOT NULL"))
            remaining, history = (
                checkpoint.where("removed_in IS NULL").select(*df.columns),
                [],
            )
        history.append(summary["norms"])
        previous_count = summary["rows"]
