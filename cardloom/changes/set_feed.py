"""Conform the manually entered feed of new and corrected sets and merge it into a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardloom.changes.versions import (
    VERSION_COLUMNS,
    origin,
    filter_unapplied_records,
    with_empty_version,
)
from cardloom.model.scope import set_verdict
from cardloom.model.specs import SETS
from cardloom.model.staging import stage_sets
from cardloom.operators.aggregates import latest_per_key
from cardloom.sources.scratch import ScratchSpace
from cardloom.sources.store import Append, Replace, TableStore, Upsert


def conform_set_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate feed records, cast them to the staging types and flag failed casts."""
    error_flags = {"bad_date": "release_date", "bad_size": "total_cards"}
    staged = stage_sets(
        feed.drop("published_at", "received_at").distinct(), ["feed_id"], error_flags
    )
    return staged.select("feed_id", *SETS.columns, *error_flags)


def _stage_with_scope_verdict(records: DataFrame) -> DataFrame:
    return stage_sets(
        records.withColumn("verdict", set_verdict()),
        carry=["verdict", *VERSION_COLUMNS],
    )


def get_latest_set_records(feed: DataFrame) -> DataFrame:
    """Return the latest staged record per set code, with its version and scope ``verdict``."""
    return _stage_with_scope_verdict(
        latest_per_key(feed.where("code IS NOT NULL"), ["code"], VERSION_COLUMNS)
    )


def init_set_table(store: TableStore, raw_sets: DataFrame) -> None:
    """Initialize the merge target table ``sets`` from a snapshot of the raw sets."""
    snapshot = _stage_with_scope_verdict(
        with_empty_version(raw_sets.distinct())
    ).withColumn("in_snapshot", lit(True))
    store.commit({"sets": Replace(snapshot, key=["id"])})


def merge_set_changes(store: TableStore, feed: DataFrame) -> None:
    """Upsert feed records into ``sets``; append those with a null code to ``quarantine``."""
    store.require(["sets"])
    invalid_records = store.unseen(
        "quarantine", feed.where("code IS NULL").distinct(), ["feed_id"]
    )
    with ScratchSpace(store.spark) as scratch:
        latest = scratch.save(get_latest_set_records(feed))
        changes = filter_unapplied_records(
            latest, store, "sets", "id", carry=["in_snapshot"]
        ).fillna(False)
        store.commit(
            {
                "sets": Upsert(changes, changes.select("id")),
                "quarantine": Append(invalid_records),
            }
        )


def merged_sets(store: TableStore) -> DataFrame:
    """Return the stored sets, labeled untouched, updated or inserted relative to the snapshot."""
    return store.read("sets").select(*SETS.columns, origin(), "feed_id", "verdict")
