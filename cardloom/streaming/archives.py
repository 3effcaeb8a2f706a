"""Verify, extract and ingest archives as they arrive, deduplicating by content."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from cardloom.operators.joins import lookup_join
from cardloom.sources.archives import (
    EXTRACTED,
    card_entries,
    checksum_status,
    open_archives,
    get_archive_outcomes,
    parse_card_entries,
    set_records,
    get_extracted_documents,
    verify_checksums,
)
from cardloom.sources.schemas import SOURCE_ARCHIVES
from cardloom.sources.store import Append, TableStore, Write
from cardloom.streaming.batches import (
    MicroBatch,
    build_counts_upsert,
    start_micro_batches,
)

_GROUP_KEY = ["dataset", "status"]

# Deduplication key. Archives that share it have the same outcome, so only the first is extracted.
_CONTENT_KEY = ["dataset", "checksum", "actual_sha256"]


def start_archive_ingest(
    archives: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append to ``card_entries``, ``set_records`` and ``quarantine``, and maintain ``totals``."""

    def plan_writes(batch: MicroBatch) -> dict[str, Write]:
        opened_archives = batch.scratch.save(
            open_archives(_deduplicate_archives(batch.rows, store))
        )
        documents = get_extracted_documents(opened_archives)
        records_by_dataset = {
            "cards": card_entries(documents),
            "sets": set_records(documents),
        }
        outcomes = get_archive_outcomes(opened_archives).withColumn(
            "checksum", checksum_status()
        )
        new_contents = batch.scratch.save(outcomes.select(*_CONTENT_KEY, "status"))
        deliveries = _with_status(batch.rows, new_contents, store)
        failed_deliveries = deliveries.where(col("status") != EXTRACTED)
        increments = _compute_increments(deliveries, new_contents, records_by_dataset)
        return {
            "card_entries": Append(parse_card_entries(records_by_dataset["cards"])),
            "set_records": Append(records_by_dataset["sets"]),
            "quarantine": Append(
                failed_deliveries.select(*SOURCE_ARCHIVES.columns, "status")
            ),
            "contents": Append(new_contents, key=_CONTENT_KEY),
            "totals": build_counts_upsert(store, "totals", increments, _GROUP_KEY),
        }

    verified_archives = verify_checksums(archives).withColumnRenamed(
        "status", "checksum"
    )
    return start_micro_batches(verified_archives, store, plan_writes, every=every)


def _deduplicate_archives(archives: DataFrame, store: TableStore) -> DataFrame:
    """Return one archive per content key, excluding keys processed in earlier batches."""
    contents = (
        archives.where("actual_sha256 IS NOT NULL")
        .groupBy(*_CONTENT_KEY)
        .agg(F.min("archive_id").alias("archive_id"))
    )
    return archives.join(
        store.unseen("contents", contents, _CONTENT_KEY), "archive_id", "left_semi"
    )


def _with_status(
    archives: DataFrame, new_contents: DataFrame, store: TableStore
) -> DataFrame:
    """Assign each archive the status of the first archive with the same content key."""
    status_lookup = new_contents
    if "contents" in store:
        status_lookup = status_lookup.unionByName(
            store.lookup("contents", archives.select(*_CONTENT_KEY).distinct())
        )
    with_status = lookup_join(
        archives, status_lookup, _CONTENT_KEY, spread_by=["archive_id"], how="left"
    )
    return with_status.withColumn("status", coalesce("status", "checksum"))


def _compute_increments(
    deliveries: DataFrame,
    new_contents: DataFrame,
    records_by_dataset: dict[str, DataFrame],
) -> DataFrame:
    increments = [
        deliveries.selectExpr(*_GROUP_KEY, "1L AS deliveries"),
        new_contents.selectExpr(*_GROUP_KEY, "1L AS distinct_contents"),
    ]
    for dataset, records in records_by_dataset.items():
        group_exprs = (f"'{dataset}' AS dataset", f"'{EXTRACTED}' AS status")
        increments.append(records.selectExpr(*group_exprs, "1L AS landed_records"))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), increments
    )
