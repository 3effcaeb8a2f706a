"""Interval join between set announcements and the card versions that list the announced set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from cardloom.changes.card_feed import parse_card_feed
from cardloom.functions.dates import MICROS_PER_HOUR
from cardloom.model.staging import front
from cardloom.operators.joins import lookup_join
from cardloom.sources.store import Append, TableStore, Write
from cardloom.streaming.batches import MicroBatch, start_micro_batches

MATCH_WINDOW_HOURS = 168
_MATCH_WINDOW_MICROS = MATCH_WINDOW_HOURS * MICROS_PER_HOUR


def start_release_matches(
    card_feed: DataFrame,
    set_feed: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each pair to ``matches`` in the micro-batch in which its second record arrives."""
    published_micros = unix_micros("published_at").alias("published")
    listings = (
        parse_card_feed(card_feed)
        .withColumn("code", explode(array_distinct(front("printings"))))
        .select(
            lit(False).alias("is_set"), "feed_id", "code", published_micros, "card_key"
        )
    )
    announcements = set_feed.select(
        lit(True).alias("is_set"), "feed_id", "code", published_micros
    )
    mentions = listings.unionByName(announcements, allowMissingColumns=True).dropna(
        subset="code"
    )

    def plan_writes(batch: MicroBatch) -> dict[str, Write]:
        dedup_key = ["is_set", "feed_id", "code"]
        new_mentions = batch.scratch.save(
            store.unseen(
                "mentions", batch.rows.distinct(), dedup_key, batch.near("published")
            )
        )
        matches = _match_cards_to_sets(cards=new_mentions, sets=new_mentions)
        if "mentions" in store:
            history = store.read("mentions").where(
                batch.near("published", _MATCH_WINDOW_MICROS)
            )
            matches = matches.union(
                _match_cards_to_sets(cards=new_mentions, sets=history)
            )
            matches = matches.union(
                _match_cards_to_sets(cards=history, sets=new_mentions)
            )
        return {"mentions": Append(new_mentions), "matches": Append(matches)}

    return start_micro_batches(
        mentions, store, plan_writes, "published", trigger_interval
    )


def _match_cards_to_sets(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Join on set code and time bucket, so a hot key only joins records that are close in time."""
    period = f"published div {_MATCH_WINDOW_MICROS}"
    listings = cards.where("NOT is_set").selectExpr(
        "feed_id AS card_feed_id",
        "code",
        "card_key",
        "published AS card_at",
        f"{period} AS period",
    )
    announcements = sets.where("is_set").selectExpr(
        "feed_id AS set_feed_id",
        "code",
        "published AS set_at",
        f"explode(sequence({period} - 1, {period} + 1)) AS period",
    )
    return (
        lookup_join(
            listings, announcements, ["code", "period"], spread_by=["card_feed_id"]
        )
        .where(f"abs(card_at - set_at) <= {_MATCH_WINDOW_MICROS}")
        .selectExpr(
            "set_feed_id",
            "card_feed_id",
            "code",
            "card_key",
            "card_at < set_at AS card_first",
        )
    )
