"""Record versioning for change feeds with late-arriving or duplicate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from cardloom.sources.store import TableStore

# The most recently published record takes precedence; the higher feed_id breaks ties.
VERSION_COLUMNS = ("published_at", "feed_id")


def with_empty_version(snapshot: DataFrame) -> DataFrame:
    """Add null version columns, so that snapshot rows sort before any feed record."""
    return snapshot.selectExpr(
        "*", "timestamp(NULL) AS published_at", "bigint(NULL) AS feed_id"
    )


def filter_unapplied_records(
    latest: DataFrame,
    store: TableStore,
    table: str,
    key: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the records that are missing from ``table`` or newer than their stored version.

    ``latest`` must have one record per key. The ``carry`` columns are copied from the stored row.
    """
    if table not in store:
        return latest
    stored_versions = store.lookup(table, latest.select(key)).select(
        key, struct(*VERSION_COLUMNS).alias("_saved"), *carry
    )
    is_newer = isnull("_saved") | (struct(*VERSION_COLUMNS) > col("_saved"))
    return latest.join(stored_versions, key, "left").where(is_newer).drop("_saved")


def origin() -> Column:
    """Label a merged row untouched, updated or inserted, using ``feed_id`` and ``in_snapshot``."""
    change_type = when(col("in_snapshot"), "updated").otherwise("inserted")
    return when(isnull("feed_id"), "untouched").otherwise(change_type).alias("origin")
