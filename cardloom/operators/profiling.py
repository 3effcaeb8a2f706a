"""Exact column profiling for a set of tables, scanning each column once.

All cells are unpivoted into one table, which is aggregated to counts per value and then per measure.
The number of shuffles is therefore independent of the column count, and skewed values are partially
aggregated before the shuffle. Strings from large tables are shuffled in compressed form.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unix_date,
    when,
    year,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    MapType,
    NumericType,
    StringType,
)

from cardloom.operators.running import with_running_total
from cardloom.operators.text_counts import count_texts, choose_partition_count
from cardloom.session import create_report_df

# Longer strings are counted by their SHA-256, whose hex digest is too long to equal an unhashed one.
_MAX_UNHASHED_LENGTH = 63

_COLUMN_METADATA_SCHEMA = (
    "column int, table_name string, column_name string, is_nested boolean"
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with missing value counts, cardinality and measure range.

    A value's measure is the number itself, 1 or 0 for a boolean, the year of a date, or the length
    of a string, array or map. ``blank_values`` counts values with measure 0, such as filled-in
    defaults, and ``top_value_rows`` is the frequency of the most common value. Arrays and maps are
    not compared by content, so that count and ``distinct_values`` are null for them. Other column
    types raise ``TypeError``.
    """
    column_metadata, indexed_tables = [], []
    for table, df in tables.items():
        indexed_tables.append(
            df.toDF(*(str(len(column_metadata) + i) for i in range(len(df.columns))))
        )
        for field in df.schema:
            is_nested = isinstance(field.dataType, ArrayType | MapType)
            names = {"table_name": table, "column_name": field.name}
            column_metadata.append(
                {"column": len(column_metadata), **names, "is_nested": is_nested}
            )

    measures = _aggregate_measures(indexed_tables)
    metadata_df = create_report_df(
        measures.sparkSession, column_metadata, _COLUMN_METADATA_SCHEMA
    )
    return metadata_df.join(_summarize_columns(measures), "column", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"zeroifnull({name}) AS {name}"
            for name in ("row_count", "null_values", "blank_values")
        ),
        "if(is_nested, NULL, zeroifnull(kinds)) AS distinct_values",
        "if(is_nested, NULL, zeroifnull(top)) AS top_value_rows",
        "min_measure",
        "median_measure",
        "max_measure",
    )


def _aggregate_measures(tables: Sequence[DataFrame]) -> DataFrame:
    """Aggregate value counts by ``column`` and ``measure``.

    Returns the row count (``rows``), distinct count (``kinds``) and highest value frequency
    (``top``). Input columns must be named by their column index.
    """
    string_cols = [
        [name for name, dtype in df.dtypes if dtype == "string"] for df in tables
    ]
    string_tables = [df.select(*cols) for df, cols in zip(tables, string_cols) if cols]
    counts = []
    if num_partitions := choose_partition_count(string_tables):
        counts.append(count_texts(string_tables, num_partitions))
        tables = [df.drop(*cols) for df, cols in zip(tables, string_cols)]
    if cells := [_unpivot_cells(df) for df in tables if df.columns]:
        value_counts = (
            reduce(DataFrame.union, cells)
            .groupBy("column", "measure", "identity")
            .count()
        )
        counts.append(
            value_counts.selectExpr(
                "column", "measure", "count AS rows", "1L AS kinds", "count AS top"
            )
        )
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy("column", "measure")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("kinds").alias("kinds"),
            F.max("top").alias("top"),
        )
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    cell_structs = (
        _describe_cell(int(field.name), df[field.name], field.dataType)
        for field in df.schema
    )
    return df.select(inline(array(*cell_structs)))


def _describe_cell(column_index: int, value: Column, dtype: DataType) -> Column:
    """Build a struct of ``column``, ``measure`` and ``identity`` for a value.

    ``identity`` distinguishes different values that have the same measure.
    """
    identity = lit(None)
    match dtype:
        case StringType():
            needs_hashing = octet_length(value) > _MAX_UNHASHED_LENGTH
            measure = length(value)
            identity = when(needs_hashing, sha2(value, 256)).otherwise(value)
        case ArrayType() | MapType():
            measure = when(value.isNotNull(), size(value))
        case DateType():
            measure = year(value)
            identity = unix_date(value)
        case LongType() | DecimalType():
            measure, identity = value, value
        case NumericType() | BooleanType():
            measure = value
        case _:
            raise TypeError(f"values of type {dtype.simpleString()} have no measure")
    return struct(
        lit(column_index).alias("column"),
        measure.cast("double").alias("measure"),
        identity.cast("string").alias("identity"),
    )


def _summarize_columns(measures: DataFrame) -> DataFrame:
    """Compute per-column statistics, finding the median by rank without collecting the values."""
    ranked = with_running_total(measures, "upto", col("rows"), ["column", "measure"])
    non_null_filter = "FILTER (WHERE measure IS NOT NULL)"
    totals = ranked.groupBy("column").agg(
        F.sum("rows").alias("row_count"),
        expr("sum(rows) FILTER (WHERE measure IS NULL) AS null_values"),
        expr("sum(rows) FILTER (WHERE measure = 0) AS blank_values"),
        expr(f"sum(kinds) {non_null_filter} AS kinds"),
        expr(f"max(top) {non_null_filter} AS top"),
        F.min("measure").alias("min_measure"),
        F.max("measure").alias("max_measure"),
        expr(f"min(upto - rows) {non_null_filter} + max(upto) AS twice_middle"),
    )
    # The totals have one row per column, so they are safe to broadcast.
    return (
        ranked.select("column", "measure", "rows", "upto")
        .join(broadcast(totals), "column")
        .where(
            "twice_middle IS NULL OR twice_middle BETWEEN 2 * (upto - rows) AND 2 * upto"
        )
        .groupBy(*totals.columns)
        .agg((F.min("measure") / 2 + F.max("measure") / 2).alias("median_measure"))
    )
