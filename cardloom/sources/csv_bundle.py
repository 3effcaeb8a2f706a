"""Export query results with different schemas as CSV in a single overwrite of one directory.

Each result is serialized to text lines, which are unioned and written partitioned by query name.
This gives each query a stable output path and removes stale partitions for queries that are no
longer in the bundle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    to_csv,
    when,
)

from cardloom.operators.running import with_running_total
from cardloom.session import create_report_df
from cardloom.sources import files
from cardloom.sources.scratch import ScratchSpace
from cardloom.sources.sinks import CSV_DIALECT, serialize_nested_columns, write_lines

ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class RenderedCsv:
    """A result materialized as CSV lines, ordered by a ``row`` ID that may have gaps."""

    columns: list[str]
    lines: DataFrame
    row_count: int


def render_csv(result: DataFrame, scratch: ScratchSpace) -> RenderedCsv:
    """Materialize a result as CSV lines, so that failures occur before any output is modified."""
    serialized = serialize_nested_columns(
        result.toDF(*(f"cell_{i}" for i in range(len(result.columns))))
    )
    lines = serialized.select(
        monotonically_increasing_id().alias("row"), _csv_line("*").alias("line")
    )
    saved_lines, metrics = scratch.save_measured(lines)
    return RenderedCsv(result.columns, saved_lines, metrics["row_count"])


def result_folder(root: str, name: str) -> str:
    """Return the partition directory of the named result."""
    return f"{root}/query={name}"


def require_replaceable(spark: SparkSession, root: str) -> None:
    """Raise an error if overwriting ``root`` would delete anything other than a previous bundle."""
    if not files.is_safe_to_overwrite(spark, root, ["query"]):
        raise FileExistsError(f"{root} holds something other than exported results")


def write_bundle(
    spark: SparkSession,
    results: Mapping[str, RenderedCsv],
    root: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite the bundle at ``root``.

    Each result is written in row order across as many files as needed, starting with
    ``part-00000.csv``. Every file has a header, and an empty result produces a header-only file.
    """
    placeholder_rows = (
        {"query": name} for name, result in results.items() if not result.row_count
    )
    lines = reduce(
        DataFrame.unionByName,
        (
            result.lines.withColumn("query", lit(name))
            for name, result in results.items()
        ),
        create_report_df(
            spark, placeholder_rows, "query string, row bigint, line string"
        ),
    )
    header = lit("")
    first_rank = lit(0)
    preceding_rows = 0
    for name, result in sorted(results.items()):
        matches_query = col("query") == name
        header = when(matches_query, _csv_line(*map(lit, result.columns))).otherwise(
            header
        )
        first_rank = when(matches_query, preceding_rows + 1).otherwise(first_rank)
        preceding_rows += max(result.row_count, 1)

    row_offset = col("rank") - first_rank
    text = concat_ws("\n", when(row_offset % rows_per_file == 0, header), "line")
    partitioned_lines = (
        with_running_total(lines, "rank", lit(1), ["query", "row"])
        .repartitionByRange("query", floor(row_offset / rows_per_file))
        .sortWithinPartitions("query", "rank")
    )
    write_lines(partitioned_lines.select("query", text), root, "query", rows_per_file)
    for name in results:
        files.renumber_part_files(spark, result_folder(root, name), "csv")


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read the named result with all columns as strings, or return None if it is missing.

    Also returns None without a ``_SUCCESS`` marker, as an unfinished write may leave partial output.
    """
    folder = result_folder(root, name)
    if not (files.exists(spark, f"{root}/_SUCCESS") and files.exists(spark, folder)):
        return None
    return spark.read.csv(folder, multiLine=True, **CSV_DIALECT)


def _csv_line(*columns: Column | str) -> Column:
    """Serialize columns as CSV. A lone null is quoted as empty because readers skip blank lines."""
    line = to_csv(
        struct(*columns), {key: str(value) for key, value in CSV_DIALECT.items()}
    )
    return coalesce(nullif(line, lit("")), lit('""'))
