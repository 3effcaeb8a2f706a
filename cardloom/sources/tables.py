"""Readers for the source tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.sources.schemas import SOURCE_TABLES

BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name].ddl).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a source table as a file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SOURCE_TABLES[name].ddl)
    # A plain path must be a directory, whereas a brace glob also matches a single file.
    path_glob = table_path(data_dir, "{" + name + "}")
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path_glob)
