"""Streaming upserts from the card feed into the card staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardloom.changes.card_feed import (
    get_invalid_records,
    filter_in_scope_records,
    latest_card_records,
    parse_card_feed,
)
from cardloom.changes.versions import VERSION_COLUMNS, filter_unapplied_records
from cardloom.model.staging import stage_cards, stage_faces, stage_keywords, stage_types
from cardloom.sources.store import Append, TableStore, Upsert, Write
from cardloom.streaming.batches import MicroBatch, start_micro_batches


def start_staging_upserts(
    card_feed: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``cards``, ``faces``, ``keywords`` and ``types``; bad records go to ``quarantine``.

    A newer record replaces all rows for its card; a delete or out-of-scope version removes them.
    ``versions`` keeps tombstones for removed cards, so a late record cannot reinsert one.
    """

    def plan_writes(batch: MicroBatch) -> dict[str, Write]:
        changes = batch.scratch.save(
            filter_unapplied_records(
                latest_card_records(batch.rows), store, "versions", "card_key"
            )
        )
        changed_keys = changes.select("card_key")
        in_scope_records = filter_in_scope_records(changes)
        new_bad_records = store.unseen(
            "quarantine", get_invalid_records(batch.rows), ["feed_id"]
        )
        return {
            "cards": Upsert(
                stage_cards(in_scope_records, carry=["feed_id"]), changed_keys
            ),
            "faces": Upsert(
                stage_faces(in_scope_records, carry=["feed_id"]), changed_keys
            ),
            "keywords": Upsert(stage_keywords(in_scope_records), changed_keys),
            "types": Upsert(stage_types(in_scope_records), changed_keys),
            "versions": Upsert(
                changes.select("card_key", *VERSION_COLUMNS), changed_keys
            ),
            "quarantine": Append(new_bad_records, key=["feed_id"]),
        }

    return start_micro_batches(
        parse_card_feed(card_feed), store, plan_writes, every=trigger_interval
    )
