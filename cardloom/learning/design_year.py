"""Estimate a year for undated cards, which otherwise all default to the latest era.

The model is a linear regression on design size features and a target encoding of the card's
keywords (``vintage``): how much later than average other cards with those keywords appeared.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    zeroifnull,
)

from cardloom.model.catalog import Catalog
from cardloom.operators.joins import lookup_join
from cardloom.operators.regression import fit_least_squares
from cardloom.sources import files
from cardloom.sources.scratch import ScratchSpace
from cardloom.sources.sinks import save_table

# The log transforms keep a few very large cards from dominating the coefficients.
DESIGN_FEATURES = {
    "text_tokens": "text_tokens",
    "rulings_count": "rulings_count",
    "color_count": "color_count",
    "face_count": "face_count",
    "log_text_tokens": "log1p(text_tokens)",
    "log_rulings_count": "log1p(rulings_count)",
}

# Deterministic split on the hash of the card key: 3/16 of dated cards are held out for evaluation.
_IS_TRAINING = "sha2(card_key, 256) >= '3'"

# Pseudo-count of average cards that shrinks each keyword's encoding towards the global mean.
_SMOOTHING_WEIGHT = 10


def estimate_design_year(catalog: Catalog, folder: str) -> DataFrame:
    """Return the actual and estimated year of each held-out or undated card.

    The keyword totals, the estimates and a report with the coefficients and holdout RMSE are saved
    under ``folder``.
    """
    spark = catalog.sets.sparkSession
    cards = catalog.cards.selectExpr(
        "card_key",
        "first_printing_year AS actual_year",
        f"if({_IS_TRAINING}, first_printing_year, NULL) AS training_year",
        "keywords",
        *(f"{sql} AS {name}" for name, sql in DESIGN_FEATURES.items()),
    )
    year = col("training_year")
    with ScratchSpace(spark) as scratch:
        cards, year_stats = scratch.save_measured(
            cards, low=F.min(year), high=F.max(year), mean=avg(year)
        )
        cards = cards.withColumn(
            "lateness", year - lit(year_stats["mean"]).cast("double")
        )
        training_cards = cards.where(year.isNotNull())
        scoring_cards = cards.where(year.isNull())
        keyword_totals = save_table(
            _aggregate_keyword_totals(training_cards), f"{folder}/keywords"
        )
        model = fit_least_squares(
            _with_keyword_target_encoding(training_cards, keyword_totals),
            [*DESIGN_FEATURES, "vintage"],
            "training_year",
        )
        lower_bounded = greatest(model.prediction(), lit(year_stats["low"]))
        estimated_year = least(lower_bounded, lit(year_stats["high"])).alias(
            "estimated_year"
        )
        estimates = _with_keyword_target_encoding(scoring_cards, keyword_totals).select(
            "card_key", "actual_year", estimated_year
        )
        estimates = save_table(estimates, f"{folder}/estimates")
    metrics = estimates.selectExpr(
        "count(actual_year) AS held_out_cards",
        "sqrt(avg(pow(estimated_year - actual_year, 2))) AS held_out_rmse",
    ).first()
    report = {
        "model": asdict(model),
        "years": [year_stats["low"], year_stats["high"]],
        **metrics.asDict(),
    }
    files.write_report(spark, f"{folder}/report.json", report)
    return estimates


def _aggregate_keyword_totals(training_cards: DataFrame) -> DataFrame:
    exploded = training_cards.withColumn("keyword", explode("keywords"))
    return exploded.groupBy("keyword").agg(
        count("*").alias("cards"), F.sum("lateness").alias("total_lateness")
    )


def _with_keyword_target_encoding(
    cards: DataFrame, keyword_totals: DataFrame
) -> DataFrame:
    """Add ``vintage``, the sum of each card's keyword encodings (leave-one-out for training cards).

    The sum uses decimals, so the result does not depend on keyword order.
    """
    leave_one_out_sum = col("total_lateness") - zeroifnull("lateness")
    leave_one_out_count = col("cards") - isnotnull("lateness").cast("int")
    encoding = (leave_one_out_sum / (leave_one_out_count + _SMOOTHING_WEIGHT)).cast(
        "decimal(14, 8)"
    )
    exploded = cards.withColumn("keyword", explode_outer("keywords"))
    return (
        lookup_join(
            exploded, keyword_totals, ["keyword"], spread_by=["card_key"], how="left"
        )
        .groupBy("card_key", "actual_year", "training_year", *DESIGN_FEATURES)
        .agg(zeroifnull(F.sum(encoding)).cast("double").alias("vintage"))
    )
