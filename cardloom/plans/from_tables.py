"""Build a lake up to a given layer from the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.model.catalog import SourceCatalog
from cardloom.plans.extract import extract, read_raw_documents
from cardloom.plans.lake import Lake
from cardloom.plans.scope_filter import filter_scope
from cardloom.plans.staging import build_staging
from cardloom.plans.warehouse import build_warehouse
from cardloom.sources.tables import read_table


def build_filtered_lake(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> Lake:
    """Build the filtered layer from the source tables and return the lake."""
    lake = Lake.at(spark, folder)
    catalog = SourceCatalog.read(spark, data_dir)
    filter_scope(lake, catalog.raw_cards, catalog.raw_sets)
    return lake


def build_warehouse_lake(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> Lake:
    """Build the layers up to the warehouse from the source tables and return the lake."""
    lake = build_filtered_lake(spark, data_dir, folder)
    build_staging(lake)
    build_warehouse(lake)
    return lake


def ingest_dataset(
    spark: SparkSession, data_dir: str, dataset: str, folder: str | None = None
) -> DataFrame:
    """Ingest a dataset's archives into a lake, record unreadable ones and return the documents."""
    lake = Lake.at(spark, folder)
    extract(
        lake,
        read_table(spark, data_dir, "source_archives").where(col("dataset") == dataset),
    )
    return read_raw_documents(lake)
