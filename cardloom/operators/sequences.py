"""Skew-tolerant lag and lead over time, for keys with any number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, when

# The number of time buckets is capped at 2 to the power of this value.
_MAX_BUCKET_BITS = 14


def with_time_buckets(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``slot``, a time-ordered bucket number with roughly equal row counts per bucket.

    There are a few buckets per shuffle partition. Their boundaries are timestamp quantiles, so
    bursts of rows are split as evenly as any other period.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min((4 * num_partitions).bit_length(), _MAX_BUCKET_BITS)
    num_buckets = 2**bits
    micros_sql = f"unix_micros({time_col})"
    quantiles_sql = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    bounds_df = df.selectExpr(
        f"percentile_approx({micros_sql}, array({quantiles_sql}), {10 * num_buckets})"
    )
    bounds_sql = ", ".join(f"{bound}L" for bound in bounds_df.first()[0] or [0])
    # Binary search for the number of buckets that end before the row's timestamp.
    step_sizes_sql = ", ".join(str(2**bit) for bit in reversed(range(bits)))
    step_sql = f"if(get(array({bounds_sql}), slot + half - 1) < {micros_sql}, slot + half, slot)"
    return df.withColumn(
        "slot",
        expr(f"aggregate(array({step_sizes_sql}), 0, (slot, half) -> {step_sql})"),
    )


def with_previous(
    df: DataFrame, key: Sequence[str], time_col: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the previous ``value`` per key. Requires time-bucketed rows."""
    return _with_neighbor(df, key, time_col, value, name, step=-1)


def with_next(
    df: DataFrame, key: Sequence[str], time_col: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the next ``value`` per key. Requires time-bucketed rows."""
    return _with_neighbor(df, key, time_col, value, name, step=1)


def _with_neighbor(
    df: DataFrame, key: Sequence[str], time_col: str, value: str, name: str, step: int
) -> DataFrame:
    """Compute ``lead`` per key without moving all of a key's rows to one task.

    Timestamps must be unique per key. Neighbors are first resolved within each time bucket. Only
    the first and last row of each bucket then go through a window that spans the whole key.
    """
    bucket_window = Window.partitionBy(*key, "slot").orderBy(time_col)
    flagged_df = df.withColumns(
        {
            "_in_slot": lead(value, step).over(bucket_window),
            "_looks_outside": lead(time_col, step).over(bucket_window).isNull(),
            "_seen_from_outside": lag(time_col, step).over(bucket_window).isNull(),
        }
    )
    interior_bucket = expr("if(_looks_outside OR _seen_from_outside, NULL, slot)")
    boundary_window = Window.partitionBy(*key, interior_bucket).orderBy(time_col)
    neighbor = when(col("_looks_outside"), lead(value, step).over(boundary_window))
    return flagged_df.select(
        *df.columns, neighbor.otherwise(col("_in_slot")).alias(name)
    )
