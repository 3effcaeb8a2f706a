"""Stage 1: verify and unpack the downloaded archives into the raw layer.

The layer holds the ``unpacked`` documents, split into rows so that no downstream task reads a whole
document, a ``provenance`` record per extracted archive, and ``failures``. A failed archive loads no
data and does not fail the job. Each task writes the text it unpacks directly, without a shuffle.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cardloom.operators.aggregates import latest_per_key
from cardloom.operators.conform import TableSpec
from cardloom.plans.lake import Lake
from cardloom.session import run_parallel, with_setting
from cardloom.sources.archives import (
    EXTRACTED,
    OPENED_ARCHIVES,
    card_entries,
    open_archives,
    get_archive_outcomes,
    parse_card_entries,
    set_records,
    get_extracted_documents,
)
from cardloom.sources.schemas import RAW_SETS
from cardloom.sources.sinks import write_json_lines, write_parquet

_LOG = logging.getLogger(__name__)

OUTCOME = TableSpec(
    {
        "archive_id": "bigint",
        "archive_name": "string",
        "dataset": "string",
        "download_url": "string",
        "status": "string",
        "data_date": "string",
        "data_version": "string",
        "json_size_bytes": "bigint",
        "sha256_verified": "boolean",
        "expected_sha256": "string",
        "actual_sha256": "string",
    }
)


def extract(lake: Lake, archives: DataFrame) -> DataFrame:
    """Overwrite the raw layer with the archives' contents and return each archive's outcome."""
    provenance_path = lake.path("raw", "provenance")
    failures_path = lake.path("raw", "failures")
    # Allow one concurrent writer per row kind, plus a spare, so Spark skips the sort by kind.
    with with_setting(lake.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        write_parquet(
            open_archives(archives), lake.path("raw", "unpacked"), partition_by=["kind"]
        )
    outcomes_df = (
        get_archive_outcomes(_read_unpacked(lake))
        .withColumn(
            "sha256_verified", expr("(expected_sha256 = actual_sha256) IS TRUE")
        )
        .selectExpr(*OUTCOME.columns)
    )
    provenance_df = outcomes_df.where(col("status") == EXTRACTED).withColumns(
        {
            "source": expr(
                "coalesce(try_parse_url(download_url, 'HOST'), download_url)"
            ),
            "ingested_at": lit(datetime.now(UTC).isoformat(timespec="seconds")),
        }
    )
    _, failure_count = run_parallel(
        lake.spark,
        lambda: write_json_lines(provenance_df, provenance_path),
        lambda: write_json_lines(
            outcomes_df.where(col("status") != EXTRACTED), failures_path
        ),
    )
    if failure_count:
        _LOG.warning(
            "%d archives could not be read; see %s", failure_count, failures_path
        )
    return read_archive_outcomes(lake)


def read_archive_outcomes(lake: Lake) -> DataFrame:
    """Read each archive's extraction outcome from the raw layer."""
    paths = [lake.path("raw", name) for name in ("provenance", "failures")]
    return lake.spark.read.schema(OUTCOME.ddl).json(paths)


def read_raw_documents(lake: Lake) -> DataFrame:
    """Read the extracted documents from the raw layer."""
    return get_extracted_documents(_read_unpacked(lake))


def _read_unpacked(lake: Lake) -> DataFrame:
    lake.require_written("raw", "unpacked")
    return lake.spark.read.schema(OPENED_ARCHIVES.ddl).parquet(
        lake.path("raw", "unpacked")
    )


def get_latest_cards(documents: DataFrame) -> DataFrame:
    """Return the latest entry per card, with its ``archive_id``. Older entries are never parsed."""
    return parse_card_entries(
        latest_per_key(card_entries(documents), ["card_key"], ["archive_id"])
    )


def get_latest_sets(documents: DataFrame) -> DataFrame:
    """Return the latest record per set code, with its ``archive_id`` and ``record_index``."""
    sets_df = set_records(documents).where("code IS NOT NULL")
    return latest_per_key(sets_df, ["code"], ["archive_id", "record_index"])


def extract_raw_cards(documents: DataFrame) -> DataFrame:
    """Build the deduplicated raw cards table from the source documents."""
    return get_latest_cards(documents).select("card_key", "faces")


def extract_raw_sets(documents: DataFrame) -> DataFrame:
    """Build the deduplicated raw sets table from the source documents."""
    return get_latest_sets(documents).select(*RAW_SETS.columns)
