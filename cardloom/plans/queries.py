"""Entry points that run each batch job on the source tables in ``data_dir``.

Each job writes its lake to ``folder``, which defaults to a new shared directory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from cardloom.model.catalog import SourceCatalog
from cardloom.model.queries import core_card_faces
from cardloom.model.specs import CORE_FACES, key_order
from cardloom.model.staging import face_count, front
from cardloom.plans.export import STANDARD_ANALYSES, SavedQuery, export_queries
from cardloom.plans.extract import extract
from cardloom.plans.from_tables import (
    ingest_dataset,
    build_filtered_lake,
    build_warehouse_lake,
)
from cardloom.plans.lake import Lake
from cardloom.plans.profile import profile
from cardloom.plans.publish import publish, count_view_rows
from cardloom.plans.rebuild import rebuild
from cardloom.plans.reconcile import reconcile
from cardloom.plans.refresh import refresh
from cardloom.plans.scope_filter import filter_scope
from cardloom.plans.staging import build_staging
from cardloom.plans.warehouse import summarize_warehouse
from cardloom.sources.archives import card_entries, parse_card_entries, set_records
from cardloom.sources.sinks import read_csv, write_preview
from cardloom.sources.tables import read_table


def extract_archives(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Verify, decompress and ingest every archive, returning one status row per archive."""
    return extract(
        Lake.at(spark, folder), read_table(spark, data_dir, "source_archives")
    )


def read_card_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one row per entry in the readable card documents, with selected front-face fields."""
    entries = card_entries(ingest_dataset(spark, data_dir, "cards", folder))
    return parse_card_entries(entries).select(
        "archive_id",
        "card_key",
        face_count().alias("face_count"),
        front("layout").alias("layout"),
        front("manaValue").alias("mana_value"),
        front("text").alias("text"),
        front("printings").alias("printings"),
    )


def read_set_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one row per record in the readable set documents."""
    return set_records(ingest_dataset(spark, data_dir, "sets", folder))


def filter_scope_layer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the filtered layer and return record counts by dataset and outcome."""
    catalog = SourceCatalog.read(spark, data_dir)
    return filter_scope(Lake.at(spark, folder), catalog.raw_cards, catalog.raw_sets)


def build_staging_layer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the filtered and staging layers and return row and error counts per staging table."""
    return build_staging(build_filtered_lake(spark, data_dir, folder))


def build_warehouse_layer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the layers up to the warehouse and return the row count of each warehouse table."""
    return summarize_warehouse(build_warehouse_lake(spark, data_dir, folder))


def profile_warehouse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build and profile the warehouse, returning missing values, min/max and skew per column."""
    return profile(build_warehouse_lake(spark, data_dir, folder))


def publish_semantic_layer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build and publish the warehouse, returning the row count of each view."""
    return count_view_rows(
        spark, publish(build_warehouse_lake(spark, data_dir, folder))
    )


def export_analyses(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    queries: Mapping[str, SavedQuery] = STANDARD_ANALYSES,
) -> DataFrame:
    """Build and publish the warehouse, export the saved queries and return the run log."""
    lake = build_warehouse_lake(spark, data_dir, folder)
    publish(lake)
    return export_queries(lake, queries)


def full_rebuild(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild every layer using only the archives and return the published card view."""
    rebuild(Lake.at(spark, folder), read_table(spark, data_dir, "source_archives"))
    return spark.table("analytics.v_card_design_features")


def reconcile_delivery(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild from the archives and reconcile, returning record counts by archive and outcome."""
    lake = Lake.at(spark, folder)
    rebuild(lake, read_table(spark, data_dir, "source_archives"))
    return reconcile(lake)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the warehouse, apply both change feeds and return the main card features."""
    lake = build_warehouse_lake(spark, data_dir, folder)
    refresh(
        lake,
        read_table(spark, data_dir, "card_feed"),
        read_table(spark, data_dir, "set_feed"),
    )
    cards = lake.tables("warehouse").read("cards")
    return cards.select(
        "card_key",
        "id",
        "mana_value",
        "face_count",
        "text_tokens",
        "type_count",
        "keyword_count",
        "color_count",
        "legalities_count",
        "rulings_count",
        "printings_count",
        "first_printing_set",
        "first_printing_date",
    )


def preview_card_faces(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the CSV preview of the warehouse card faces and read it back with row numbers."""
    path = Lake.at(spark, folder).path("previews", "warehouse", "card_faces")
    faces = core_card_faces(spark, data_dir)
    write_preview(faces, key_order(CORE_FACES), path)
    output_columns = ("card_id", "face_index", "name", "colors", "mana_cost", "text")
    # The preview is a single small file, so the generated IDs are consecutive and in file order.
    return (
        read_csv(spark, path, faces.columns)
        .select(
            (monotonically_increasing_id() + 1).alias("row_position"), *output_columns
        )
        .withColumn("face_index", col("face_index").cast("bigint"))
        .fillna("")
    )
