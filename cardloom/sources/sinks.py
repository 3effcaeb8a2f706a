"""Writers that collect write metrics and refuse to overwrite anything but a previous output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, to_json

from cardloom.operators.aggregates import alias_columns
from cardloom.sources import files

PREVIEW_ROWS = 100

# RFC 4180 CSV, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable (one task reads each file), so keep the files small.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 50_000,
}


def _write(
    rows: DataFrame, path: str, kind: str, metrics: Mapping[str, Column], **options
) -> dict:
    if not files.is_safe_to_overwrite(
        rows.sparkSession, path, options.get("partitionBy") or ()
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    observation = Observation()
    observed_df = rows.observe(
        observation, expr("count(1) AS row_count"), *alias_columns(metrics)
    )
    observed_df.write.save(path, kind, mode="overwrite", **options)
    return observation.get


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict:
    """Write a Parquet table and return its ``row_count`` and the given metrics."""
    partition_columns = list(partition_by) or None
    return _write(
        rows,
        path,
        "parquet",
        metrics,
        partitionBy=partition_columns,
        compression="zstd",
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_lines(rows: DataFrame, path: str, gzip: bool = False) -> int:
    """Write UTF-8 JSON Lines, which readers can split by line, and return the row count."""
    options = _GZIP if gzip else {}
    return _write(rows, path, "json", {}, encoding="UTF-8", **options)["row_count"]


def write_lines(
    rows: DataFrame, path: str, partition_by: str, max_records_per_file: int
) -> None:
    """Write partitioned text files. ``rows`` must have only a text column and ``partition_by``."""
    options = {
        "partitionBy": [partition_by],
        "maxRecordsPerFile": max_records_per_file,
        "compression": "none",
    }
    _write(rows, path, "text", {}, **options)


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings."""

    def serialize_column(name: str, dtype: str) -> Column:
        column = col("`" + name.replace("`", "``") + "`")
        return to_json(column).alias(name) if dtype.endswith(">") else column

    return rows.select(*(serialize_column(name, dtype) for name, dtype in rows.dtypes))


def write_csv(rows: DataFrame, path: str) -> int:
    """Write CSV with a header, serializing nested columns to JSON, and return the row count.

    Sort order is preserved when the part files are read in filename order.
    """
    return _write(serialize_nested_columns(rows), path, "csv", {}, **CSV_DIALECT)[
        "row_count"
    ]


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of ``write_csv`` with every column as a string."""
    ddl = ", ".join(f"`{name}` string" for name in columns)
    return spark.read.csv(path, ddl, multiLine=True, enforceSchema=False, **CSV_DIALECT)


def write_preview(rows: DataFrame, order: Sequence[str], path: str) -> int:
    """Write the first ``PREVIEW_ROWS`` rows by ``order`` to one CSV file for manual inspection."""
    return write_csv(rows.orderBy(*order).limit(PREVIEW_ROWS), path)


def in_key_order(
    rows: DataFrame, order: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Sort globally, breaking ties by input partition ID so duplicate rows do not cause skew.

    With ``distinct``, deduplicate in the same shuffle instead. This assumes few duplicates.
    """
    if distinct:
        return rows.repartitionByRange(*order).distinct().sortWithinPartitions(*order)
    with_partition_id = rows.withColumn("_split", spark_partition_id())
    return with_partition_id.orderBy(*order, "_split").drop("_split")
