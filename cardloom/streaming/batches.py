"""Write a stream to a table store, committing each micro-batch exactly once.

Feed records can arrive arbitrarily late, so no watermark could evict operator state without
dropping records. These jobs instead keep their state in stored tables, committed atomically with
the results and the batch ID. A batch replayed after a restart is either skipped or reprocessed
from the same state.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cardloom.sources import files
from cardloom.sources.scratch import ScratchSpace
from cardloom.sources.store import TableStore, Upsert, Write


class LostCheckpointError(RuntimeError):
    """Raised when a store has committed batches that are missing from its streaming checkpoint."""


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, materialized for reuse.

    Attributes:
        scratch: Scratch storage that is deleted when the batch finishes.
        span: The minimum and maximum of the event-time column, if the stream has one.
    """

    rows: DataFrame
    scratch: ScratchSpace
    span: tuple

    def near(self, column: str, margin: int = 0) -> Column:
        """Return a predicate for stored rows within ``margin`` of this batch's event-time range."""
        if None in self.span:
            return lit(False)
        earliest, latest = map(lit, self.span)
        return col(column).between(earliest - margin, latest + margin)


def start_micro_batches(
    stream: DataFrame,
    store: TableStore,
    plan_writes: Callable[[MicroBatch], Mapping[str, Write]],
    event_time_column: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the writes returned by ``plan_writes`` for each micro-batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as "5 minutes". A restart resumes from the checkpoint under the store root. If that
    checkpoint is lost or rolled back, batch IDs are no longer valid and the query fails.
    """
    time_bounds = (
        {"earliest": F.min(event_time_column), "latest": F.max(event_time_column)}
        if event_time_column
        else {}
    )
    checkpoint = f"{store.root}/_checkpoint"

    def read_stream_id() -> str | None:
        if files.exists(store.spark, metadata_path := f"{checkpoint}/metadata"):
            return json.loads(files.read_text(store.spark, metadata_path))["id"]
        return None

    if store.stream_id not in (None, read_stream_id()):
        raise LostCheckpointError(
            f"{checkpoint} is not that of the stream {store.stream_id}"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.last_batch:
            raise LostCheckpointError(
                f"{checkpoint} is at batch {batch_id}, not {store.last_batch}"
            )
        if batch_id == store.last_batch:
            return
        store.stream_id = read_stream_id()
        with ScratchSpace(store.spark) as scratch:
            materialized_df, metrics = scratch.save_measured(batch_df, **time_bounds)
            batch = MicroBatch(
                materialized_df, scratch, tuple(metrics[bound] for bound in time_bounds)
            )
            store.commit(plan_writes(batch), batch=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def compute_running_sums(
    store: TableStore, table: str, increments: DataFrame, key: list[str]
) -> DataFrame:
    """Add ``increments`` to the stored totals and return the sums for the affected keys."""
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in increments.columns
        if name not in key
    ]
    if table in store:
        existing_totals = store.lookup(table, increments.select(*key).distinct())
        increments = increments.unionByName(existing_totals.select(*increments.columns))
    return increments.groupBy(*key).agg(*sums)


def build_counts_upsert(
    store: TableStore, table: str, increments: DataFrame, key: list[str]
) -> Upsert:
    """Build an upsert that adds ``increments`` to a stored table of counts."""
    return Upsert(
        compute_running_sums(store, table, increments, key),
        increments.select(*key).distinct(),
    )
