"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.sources import files
from cardloom.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality bigint, toxic bigint"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 labels for a subset of documents. Return no rows if the table is missing."""
    path = table_path(data_dir, "labels")
    return spark.read.schema(LABELS_SCHEMA).parquet(
        *([path] if files.exists(spark, path) else [])
    )
