"""Entry points for the jobs that process the change feeds in ``data_dir``.

Output tables are written to ``folder``, which defaults to a new shared folder. Reuse the same
folder to merge incrementally.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from cardloom.changes import card_feed, history, impact, set_feed
from cardloom.model.catalog import SourceCatalog
from cardloom.model.scope import card_verdict
from cardloom.model.staging import face_count
from cardloom.plans.extract import extract_raw_cards
from cardloom.plans.from_tables import ingest_dataset
from cardloom.sources.scratch import resolve_output_folder
from cardloom.sources.sinks import save_table
from cardloom.sources.store import TableStore
from cardloom.sources.tables import read_table


def parse_card_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return deduplicated card changes with their status, and quarantine the invalid ones."""
    feed = read_table(spark, data_dir, "card_feed")
    return card_feed.validate_card_feed(feed, resolve_output_folder(spark, folder))


def conform_set_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate set changes, cast them to the staging types and flag failed casts."""
    return set_feed.conform_set_feed(read_table(spark, data_dir, "set_feed"))


def merge_card_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the card feed into a stored snapshot of the raw cards; return one row per card."""
    store = TableStore(spark, resolve_output_folder(spark, folder))
    if "cards" not in store:
        card_feed.init_card_catalog(store, read_table(spark, data_dir, "raw_cards"))
    card_feed.merge_card_changes(store, read_table(spark, data_dir, "card_feed"))
    return card_feed.merged_cards(store).select(
        "card_key",
        "origin",
        "feed_id",
        face_count().alias("face_count"),
        get("faces.text", 0).alias("text"),
        card_verdict().alias("verdict"),
    )


def merge_set_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the set feed into a stored snapshot of the raw sets; return one row per set."""
    store = TableStore(spark, resolve_output_folder(spark, folder))
    if "sets" not in store:
        set_feed.init_set_table(store, read_table(spark, data_dir, "raw_sets"))
    set_feed.merge_set_changes(store, read_table(spark, data_dir, "set_feed"))
    return set_feed.merged_sets(store)


def first_printing_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards whose first printing changes when the set feed is applied."""
    catalog = SourceCatalog.read(spark, data_dir)
    return impact.first_printing_restatement(
        catalog, read_table(spark, data_dir, "set_feed")
    )


def delivery_diff(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Classify each card in the archives as added, changed or unchanged against the raw cards."""
    incoming = extract_raw_cards(ingest_dataset(spark, data_dir, "cards", folder))
    return impact.delivery_diff(read_table(spark, data_dir, "raw_cards"), incoming)


def legality_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save and return the validity intervals of each card's legality status per format."""
    intervals = history.legality_history(read_table(spark, data_dir, "card_feed"))
    return save_table(
        intervals, f"{resolve_output_folder(spark, folder)}/legality_history"
    )


def catalog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-scope card count and mean complexity after each day of card changes."""
    raw_cards = read_table(spark, data_dir, "raw_cards")
    return history.catalog_by_day(raw_cards, read_table(spark, data_dir, "card_feed"))
