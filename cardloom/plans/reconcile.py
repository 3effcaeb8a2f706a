"""Reconcile source records with the warehouse to verify that none were lost or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from cardloom.model.scope import card_verdict, set_verdict
from cardloom.operators.rules import KEPT
from cardloom.plans.extract import (
    read_archive_outcomes,
    read_raw_documents,
    get_latest_cards,
    get_latest_sets,
)
from cardloom.plans.lake import Lake
from cardloom.sources.archives import card_entries, set_records
from cardloom.sources.sinks import save_table

OUTCOMES = ("without_code", "superseded", "out_of_scope", "loaded")
MAX_REPORTED_MISMATCHES = 10


class ReconciliationError(ValueError):
    """Raised when the warehouse has missing, duplicate or unexpected records."""


def reconcile(lake: Lake) -> DataFrame:
    """Reconcile the warehouse with the raw layer and return record counts by archive and outcome.

    Overwrites ``audit/trace`` with one row per source card or set, holding its archive, key and
    outcome. The keys marked as loaded must match the warehouse keys one-to-one.
    """
    lake.tables("warehouse").require(["cards", "sets"])
    trace = save_table(
        _trace_record_outcomes(read_raw_documents(lake)), lake.path("audit", "trace")
    )
    if mismatches := _find_mismatches(lake, trace).take(MAX_REPORTED_MISMATCHES):
        raise ReconciliationError(
            f"among others: {[row.asDict() for row in mismatches]}"
        )
    counts = trace.groupBy("archive_id").agg(
        count("*").alias("records"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
    )
    archives = read_archive_outcomes(lake).select("archive_id", "dataset", "status")
    return archives.join(counts, "archive_id", "left").fillna(0, ["records", *OUTCOMES])


def _trace_record_outcomes(documents: DataFrame) -> DataFrame:
    def with_verdict(
        records: DataFrame, latest: DataFrame, join_key: str, verdict: Column
    ) -> DataFrame:
        """Left join the latest records' scope ``verdict`` on ``archive_id`` and ``join_key``."""
        verdicts = latest.select("archive_id", join_key, verdict.alias("verdict"))
        return records.join(verdicts, ["archive_id", join_key], "left")

    cards = with_verdict(
        card_entries(documents), get_latest_cards(documents), "card_key", card_verdict()
    )
    sets = with_verdict(
        set_records(documents),
        get_latest_sets(documents),
        "record_index",
        set_verdict(),
    )
    outcome = (
        when(isnull("record_key"), "without_code")
        .when(isnull("verdict"), "superseded")
        .when(col("verdict") != KEPT, "out_of_scope")
        .otherwise("loaded")
    )
    return (
        cards.selectExpr(
            "archive_id", "'cards' AS dataset", "card_key AS record_key", "verdict"
        )
        .union(sets.selectExpr("archive_id", "'sets'", "code", "verdict"))
        .withColumn("outcome", outcome)
    )


def _find_mismatches(lake: Lake, trace: DataFrame) -> DataFrame:
    store = lake.tables("warehouse")
    return (
        trace.where("outcome = 'loaded'")
        .selectExpr("dataset", "record_key", "false AS is_saved")
        .union(store.read("cards").selectExpr("'cards'", "card_key", "true"))
        .union(store.read("sets").selectExpr("'sets'", "id", "true"))
        .groupBy("dataset", "record_key")
        .agg(
            expr("count_if(NOT is_saved) AS loaded"),
            expr("count_if(is_saved) AS saved"),
        )
        .where("loaded <> 1 OR saved <> 1")
    )
