"""Color classifier trained on older cards, to flag recent cards that resemble another color.

The model is multinomial naive Bayes with Laplace smoothing over a card's keywords and types. It is
stored as a table with one row per feature (``trait``), so neither training nor scoring limits the
vocabulary size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardloom.functions.nested import prefix_tags
from cardloom.model.catalog import Catalog
from cardloom.model.vocabulary import COLORS, TYPE_LISTS
from cardloom.operators.joins import attach_totals, lookup_join
from cardloom.sources import files
from cardloom.sources.scratch import ScratchSpace
from cardloom.sources.sinks import save_table

TEST_START_YEAR = 2021

# Decimal sums are order-independent, so cards with identical features get identical scores.
_LOG_TYPE = "decimal(18, 12)"
_HAS_COLOR = {name: f"actual_color = '{name.title()}'" for name in COLORS}


def predict_card_color(
    catalog: Catalog, folder: str, test_start_year: int = TEST_START_YEAR
) -> DataFrame:
    """Return the actual and predicted color of each recent monocolored card.

    Feature weights, predictions and a report with priors and accuracy are saved under ``folder``.
    """
    spark = catalog.sets.sparkSession
    features = concat(
        *(
            prefix_tags(col(tag_column), f"{tag_column}:")
            for tag_column in ("keywords", *TYPE_LISTS.values())
        )
    )
    color = coalesce(*(when(col(f"is_{name}"), name.title()) for name in COLORS))
    examples = catalog.cards.where(
        "is_mono AND first_printing_year IS NOT NULL"
    ).select(
        "card_key",
        color.alias("actual_color"),
        (col("first_printing_year") < test_start_year).alias("is_older"),
        features.alias("traits"),
    )
    class_count_exprs = {
        name: expr(f"count_if(is_older AND {predicate})")
        for name, predicate in _HAS_COLOR.items()
    }
    with ScratchSpace(spark) as scratch:
        examples, observed_counts = scratch.save_measured(examples, **class_count_exprs)
        class_counts = {name: observed_counts[name] for name in COLORS}
        weights = save_table(
            _compute_feature_log_probs(examples.where("is_older")),
            f"{folder}/trait_weights",
        )
        scored = _predict_colors(examples.where("NOT is_older"), weights, class_counts)
        predictions = save_table(scored, f"{folder}/predictions")
    metrics = predictions.selectExpr(
        "count(*) AS recent_cards",
        "avg(int(predicted_color = actual_color)) AS accuracy",
    ).first()
    report = {"training_cards": class_counts, **metrics.asDict()}
    files.write_report(spark, f"{folder}/report.json", report)
    return predictions


def _compute_feature_log_probs(training_cards: DataFrame) -> DataFrame:
    """Compute the smoothed log probability of each feature given each color."""
    counts = (
        training_cards.withColumn("trait", explode("traits"))
        .groupBy("trait")
        .agg(
            *(
                expr(f"count_if({predicate}) + 1 AS {name}")
                for name, predicate in _HAS_COLOR.items()
            )
        )
    )
    totals = counts.agg(*(F.sum(name).alias(f"all_{name}") for name in COLORS))
    log_probs = (
        f"CAST(ln({name} / all_{name}) AS {_LOG_TYPE}) AS {name}" for name in COLORS
    )
    return attach_totals(counts, totals).selectExpr("trait", *log_probs)


def _predict_colors(
    cards: DataFrame, weights: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Predict each card's color and its probability, ignoring features unseen in training."""
    card_columns = ["card_key", "actual_color"]
    log_priors = {
        name: math.log(count) for name, count in class_counts.items() if count
    }
    if not log_priors:
        return cards.selectExpr(
            *card_columns,
            "string(NULL) AS predicted_color",
            "double(NULL) AS probability",
        )
    scores = (
        struct(
            (zeroifnull(F.sum(name)).cast("double") + log_prior).alias("score"),
            lit(name.title()).alias("color"),
        )
        for name, log_prior in log_priors.items()
    )
    softmax_denominator = (
        "aggregate(scores, 0D, (odds, other) -> odds + exp(other.score - best.score))"
    )
    exploded = cards.select(*card_columns, explode_outer("traits").alias("trait"))
    return (
        lookup_join(exploded, weights, ["trait"], spread_by=["card_key"], how="left")
        .groupBy(*card_columns)
        .agg(array(*scores).alias("scores"))
        .withColumn("best", array_max("scores"))
        .selectExpr(
            *card_columns,
            "best.color AS predicted_color",
            f"1 / {softmax_denominator} AS probability",
        )
    )
