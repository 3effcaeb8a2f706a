"""Historical tables derived from the card change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    expr,
    lag,
    map_keys,
)

from cardloom.changes.card_feed import (
    IS_VALID_RECORD,
    parse_card_feed,
    build_record_designs,
)
from cardloom.changes.versions import VERSION_COLUMNS
from cardloom.functions.dates import utc_day
from cardloom.model.catalog import card_designs
from cardloom.model.scope import filter_cards
from cardloom.model.staging import front
from cardloom.operators.aggregates import latest_per_key
from cardloom.operators.sequences import with_next, with_previous, with_time_buckets


def legality_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each card's legality status per format.

    Each record is compared with the card's previous version to keep only the events where a status
    is added, changed or removed. A validity interval runs from one such event to the next.
    """
    empty_map = expr("CAST(map() AS map<string, string>)")
    statuses = coalesce(front("legalities"), empty_map)
    records = (
        parse_card_feed(with_time_buckets(feed, "published_at"))
        .where(IS_VALID_RECORD)
        .select("card_key", "slot", *VERSION_COLUMNS, statuses.alias("new"))
        .withColumnRenamed("published_at", "valid_from")
    )
    versions = latest_per_key(records, ["card_key", "valid_from"], ["feed_id"])
    status_changes = (
        with_previous(versions, ["card_key"], "valid_from", value="new", name="old")
        .withColumn("old", coalesce("old", empty_map))
        .withColumn(
            "format_name", explode(array_union(map_keys("new"), map_keys("old")))
        )
        .where("new[format_name] IS DISTINCT FROM old[format_name]")
        .selectExpr(
            "card_key",
            "format_name",
            "new[format_name] AS status",
            "valid_from",
            "slot",
        )
    )
    intervals = with_next(
        status_changes,
        ["card_key", "format_name"],
        "valid_from",
        value="valid_from",
        name="valid_to",
    )
    return intervals.where("status IS NOT NULL").drop("slot")


def catalog_by_day(raw_cards: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the in-scope card count and mean complexity at the end of each day with changes.

    Uses running totals to avoid materializing a catalog per day. Each card's latest state of the
    day contributes a delta from its previous state, with the snapshot as the baseline.
    """
    states = build_record_designs(feed).select(
        "card_key",
        utc_day(col("published_at")).alias("catalog_day"),
        *VERSION_COLUMNS,
        expr("if(is_kept, design_complexity_score, NULL) AS score"),
    )
    snapshot = card_designs(filter_cards(raw_cards)).selectExpr(
        "card_key", "design_complexity_score AS score"
    )
    # In both windows, a partition holds at most one row per day.
    card_window = Window.partitionBy("card_key").orderBy("catalog_day")
    cumulative_window = Window.orderBy("catalog_day")
    return (
        latest_per_key(states, ["card_key", "catalog_day"], VERSION_COLUMNS)
        .unionByName(snapshot, allowMissingColumns=True)
        .withColumn("score_before", lag("score").over(card_window))
        .groupBy("catalog_day")
        .agg(
            expr("count(score) - count(score_before) AS more_cards"),
            expr("sum(coalesce(score, 0) - coalesce(score_before, 0)) AS more_score"),
        )
        .select(
            "catalog_day",
            F.sum("more_cards").over(cumulative_window).alias("kept_cards"),
            F.sum("more_score").over(cumulative_window).alias("scores"),
        )
        .where("catalog_day IS NOT NULL")
        .selectExpr(
            "catalog_day",
            "kept_cards",
            "try_divide(scores, kept_cards) AS avg_complexity_score",
        )
    )
