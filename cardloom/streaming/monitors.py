"""Running counts over the card feed. Late records update the period they were published in."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, unix_micros
from pyspark.sql.streaming import StreamingQuery

from cardloom.changes.card_feed import filter_in_scope_records, parse_card_feed
from cardloom.functions.dates import MICROS_PER_HOUR, utc_day, utc_week_start
from cardloom.model.staging import card_keywords
from cardloom.sources.store import Append, TableStore, Write
from cardloom.streaming.batches import (
    MicroBatch,
    build_counts_upsert,
    start_micro_batches,
)

LATE_AFTER_HOURS = 24


def start_feed_health(
    card_feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_counts`` of records, duplicates and late records per day and status."""
    delay_micros = unix_micros("received_at") - unix_micros("published_at")
    records = parse_card_feed(card_feed).select(
        "feed_id",
        utc_day(col("published_at")).alias("feed_day"),
        "status",
        (delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("is_late"),
    )
    group_key = ["feed_day", "status"]

    def plan_writes(batch: MicroBatch) -> dict[str, Write]:
        distinct_records = batch.rows.distinct()
        new_records = store.unseen(
            "seen_records", distinct_records, ["feed_id"], batch.near("feed_day")
        )
        # Count every row as a duplicate, then subtract one for each record's first occurrence.
        duplicate_increments = batch.rows.selectExpr(*group_key, "1L AS repeated_rows")
        increments = new_records.selectExpr(
            *group_key,
            "1L AS records",
            "-1L AS repeated_rows",
            "bigint(is_late) AS late_records"
        ).unionByName(duplicate_increments, allowMissingColumns=True)
        return {
            "seen_records": Append(new_records.select("feed_id", "feed_day")),
            "daily_counts": build_counts_upsert(
                store, "daily_counts", increments, group_key
            ),
        }

    return start_micro_batches(records, store, plan_writes, "feed_day", every)


def start_mechanic_activity(
    card_feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_counts`` of distinct in-scope versions and cards per mechanic."""
    versions = filter_in_scope_records(parse_card_feed(card_feed)).select(
        "feed_id",
        "card_key",
        utc_week_start(col("published_at")).alias("week_start"),
        explode(card_keywords()).alias("mechanic"),
    )
    group_key = ["week_start", "mechanic"]

    def plan_writes(batch: MicroBatch) -> dict[str, Write]:
        def get_new_keys(table: str, column: str) -> DataFrame:
            batch_keys = batch.rows.select(*group_key, column).distinct()
            return store.unseen(
                table, batch_keys, batch_keys.columns, batch.near("week_start")
            )

        new_versions = get_new_keys("seen_versions", "feed_id")
        new_cards = get_new_keys("seen_cards", "card_key")
        increments = new_versions.selectExpr(*group_key, "1L AS versions").unionByName(
            new_cards.selectExpr(*group_key, "1L AS cards"), allowMissingColumns=True
        )
        return {
            "seen_versions": Append(new_versions),
            "seen_cards": Append(new_cards),
            "weekly_counts": build_counts_upsert(
                store, "weekly_counts", increments, group_key
            ),
        }

    return start_micro_batches(versions, store, plan_writes, "week_start", every)
