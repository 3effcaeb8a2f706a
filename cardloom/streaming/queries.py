"""Run each streaming job over the tables in ``data_dir`` until all available data is processed.

Output tables and the checkpoint are written to ``folder``, so a later run can resume from there.
If ``folder`` is omitted, a new shared folder is used.
"""

from pyspark.sql import DataFrame, SparkSession

from cardloom.model.catalog import SourceCatalog
from cardloom.sources.scratch import resolve_output_folder
from cardloom.sources.store import TableStore
from cardloom.sources.tables import stream_table
from cardloom.streaming.archives import start_archive_ingest
from cardloom.streaming.monitors import start_feed_health, start_mechanic_activity
from cardloom.streaming.release_matches import start_release_matches
from cardloom.streaming.set_profiles import read_current_profiles, start_set_profiles
from cardloom.streaming.staging import start_staging_upserts


def _open_store(spark: SparkSession, folder: str | None) -> TableStore:
    return TableStore(spark, resolve_output_folder(spark, folder))


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest archives and return delivery, content and record counts per dataset and status."""
    store = _open_store(spark, folder)
    start_archive_ingest(
        stream_table(spark, data_dir, "source_archives"), store
    ).awaitTermination()
    return store.read("totals")


def stream_staging_upserts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the card feed into the staging tables and return the resulting card faces."""
    store = _open_store(spark, folder)
    start_staging_upserts(
        stream_table(spark, data_dir, "card_feed"), store
    ).awaitTermination()
    return store.read("faces").select(
        "card_key",
        "card_id",
        "face_index",
        "name",
        "mana_value",
        "type",
        "text",
        "feed_id",
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the card feed's records, duplicates and late records per day and status."""
    store = _open_store(spark, folder)
    start_feed_health(
        stream_table(spark, data_dir, "card_feed"), store
    ).awaitTermination()
    return store.read("daily_counts")


def stream_mechanic_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the published versions and cards per week and mechanic."""
    store = _open_store(spark, folder)
    start_mechanic_activity(
        stream_table(spark, data_dir, "card_feed"), store
    ).awaitTermination()
    return store.read("weekly_counts")


def stream_set_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the set profiles from the card feed and return the resulting profiles."""
    store = _open_store(spark, folder)
    card_feed = stream_table(spark, data_dir, "card_feed")
    start_set_profiles(
        SourceCatalog.read(spark, data_dir), card_feed, store
    ).awaitTermination()
    return read_current_profiles(store)


def stream_release_matches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Match set announcements to card versions that list the set, published within a week."""
    store = _open_store(spark, folder)
    feeds = (stream_table(spark, data_dir, name) for name in ("card_feed", "set_feed"))
    start_release_matches(*feeds, store).awaitTermination()
    return store.read("matches")
