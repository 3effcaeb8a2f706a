"""Verify downloaded archives, split their documents into rows and parse the records."""

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    from_json,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.functions.text import first_token
from cardloom.operators.aggregates import with_column_computed_once
from cardloom.operators.conform import TableSpec
from cardloom.sources.schemas import (
    FACES_TYPE,
    RAW_SETS,
    SET_DOCUMENT_NAMES,
    SOURCE_ARCHIVES,
)
from cardloom.sources.scratch import materialize
from cardloom.sources.unpacking import (
    MAX_BUFFER_BYTES,
    validate_and_read_archive,
    batch_rows,
)

VERIFIED = "verified"
EXTRACTED = "extracted"

# Archive metadata available before decompression.
_VERIFIED_COLUMNS = {
    "archive_id": "bigint",
    "archive_name": "string",
    "dataset": "string",
    "download_url": "string",
    "status": "string",
    "expected_sha256": "string",
    "actual_sha256": "string",
}

# One row per fragment. Concatenating ``lead`` and ``json`` in ``piece`` order reproduces the exact
# document. Card and set fragments have an ``entry_index``; cards also have an ``entry_key``.
DOCUMENT_FRAGMENTS = TableSpec(
    {
        "archive_id": "bigint",
        "dataset": "string",
        "piece": "bigint",
        "lead": "string",
        "json": "string",
        "entry_index": "bigint",
        "entry_key": "string",
    }
)

# An opened archive has two kinds of rows: its document fragments and a single outcome row.
OPENED_ARCHIVES = TableSpec(
    {
        **_VERIFIED_COLUMNS,
        "data_date": "string",
        "data_version": "string",
        "json_size_bytes": "bigint",
        **DOCUMENT_FRAGMENTS.columns,
        "kind": "string",
    }
)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<dataset>/*.xz`` files and their ``.sha256`` sidecars as source archives.

    Archive IDs are assigned in arrival order, so the latest version of a card takes precedence.
    """

    def read_binary_files(pattern: str) -> DataFrame:
        reader = spark.read.format("binaryFile")
        return reader.load(folder, recursiveFileLookup=True, pathGlobFilter=pattern)

    archives = read_binary_files("*.xz")
    sidecars = read_binary_files("*.xz.sha256").select(
        regexp_replace("path", r"\.sha256$", "").alias("path"),
        col("content").cast("string").alias("sidecar"),
    )
    archive_metadata = materialize(
        archives.select("path", col("modificationTime").alias("landed_at"))
        .join(sidecars, "path", "left")
        .orderBy("landed_at", "path")
        .withColumn("archive_id", monotonically_increasing_id())
    )
    path_columns = {
        "archive_name": element_at(split("path", "/"), -1),
        "dataset": element_at(split("path", "/"), -2),
        "download_url": col("path"),
    }
    contents = archives.select("path", "content").join(archive_metadata, "path")
    return contents.withColumns(path_columns).select(*SOURCE_ARCHIVES.columns)


def verify_checksums(archives: DataFrame) -> DataFrame:
    """Add both digests and a ``status``: no_content, no_sidecar, mismatch or verified."""
    digests = {
        "expected_sha256": first_token(col("sidecar")),
        "actual_sha256": sha2("content", 256),
    }
    return archives.withColumns(digests).withColumn("status", checksum_status())


def checksum_status() -> Column:
    """Return an archive's checksum status by comparing its expected and actual digests."""
    return (
        when(isnull("actual_sha256"), "no_content")
        .when(isnull("expected_sha256"), "no_sidecar")
        .when(expr("expected_sha256 = actual_sha256"), VERIFIED)
        .otherwise("mismatch")
    )


def open_archives(
    archives: DataFrame, with_documents: bool = True, held_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Verify each archive, then extract it into ``OPENED_ARCHIVES`` rows without ``content``.

    The task that reads an archive also validates it and identifies which fragments are entries.
    This avoids a later join on the document text, and a corrupt archive yields only an outcome row.
    """
    schema = StructType.fromDDL(OPENED_ARCHIVES.ddl)
    arrow_schema = to_arrow_schema(schema)

    def extract_rows(archive: dict) -> Iterator[dict]:
        content = archive.pop("content")
        is_verified = archive["status"] == VERIFIED
        metadata, fragments = (
            validate_and_read_archive(content, held_bytes) if is_verified else ({}, ())
        )
        yield archive | metadata | {"kind": "outcome"}
        base_row = {name: archive[name] for name in ("archive_id", "dataset")} | {
            "kind": "document"
        }
        for index, fragment in enumerate(fragments if with_documents else ()):
            row = base_row | {
                "piece": index,
                "lead": fragment.lead,
                "json": fragment.text,
            }
            if fragment.under_data == metadata["has_envelope"]:
                row.update(entry_index=fragment.position, entry_key=fragment.name)
            yield row

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        archive_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for rows in batch_rows(chain.from_iterable(map(extract_rows, archive_rows))):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(arrow_schema))
            )

    archives_with_status = verify_checksums(archives).select(
        *_VERIFIED_COLUMNS, "content"
    )
    return archives_with_status.mapInArrow(extract_partition, schema)


def get_archive_outcomes(opened_archives: DataFrame) -> DataFrame:
    """Return one row per archive with its final status.

    The verified status is replaced by bad_archive, bad_json or extracted. Extracted archives also
    include the document's ``data_date``, ``data_version`` and size.
    """
    return opened_archives.where("kind = 'outcome'")


def get_extracted_documents(opened_archives: DataFrame) -> DataFrame:
    """Return the documents of the extracted archives as ``DOCUMENT_FRAGMENTS`` rows."""
    return opened_archives.where("kind = 'document'").select(
        *DOCUMENT_FRAGMENTS.columns
    )


def card_entries(documents: DataFrame) -> DataFrame:
    """Return the unparsed card entries as ``archive_id``, ``card_key`` and ``json``."""
    return documents.where(
        "dataset = 'cards' AND entry_key IS NOT NULL AND (startswith(json, '[') OR json = 'null')"
    ).selectExpr("archive_id", "entry_key AS card_key", "json")


def parse_card_entries(entries: DataFrame) -> DataFrame:
    """Replace the ``json`` column with parsed ``faces``, ignoring fields not in the schema."""
    return with_column_computed_once(
        entries, "faces", from_json("json", FACES_TYPE)
    ).drop("json")


def set_records(documents: DataFrame) -> DataFrame:
    """Parse set documents into ``archive_id``, ``record_index`` and the raw set columns."""
    json_spec = TableSpec(
        {
            SET_DOCUMENT_NAMES[name]: data_type
            for name, data_type in RAW_SETS.columns.items()
        }
    )
    records = documents.where(
        "dataset = 'sets' AND entry_index IS NOT NULL AND entry_key IS NULL"
    )
    return with_column_computed_once(
        records, "record", from_json("json", json_spec.ddl)
    ).selectExpr(
        "archive_id",
        "entry_index AS record_index",
        *(f"record.{field} AS {name}" for name, field in SET_DOCUMENT_NAMES.items()),
    )
