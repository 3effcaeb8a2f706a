"""Aggregation and ranking helpers shared across analyses."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from cardloom.functions.numbers import safe_ratio


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def flag_share(flag: Column) -> Column:
    """Return an aggregate for the fraction of rows where ``flag`` is true."""
    return count_if(flag) / count("*")


def flag_percent(flag: Column) -> Column:
    """Return ``flag_share`` as a percentage, multiplying first so rounding midpoints stay exact."""
    return count_if(flag) * 100.0 / count("*")


def conditional_means(
    value: Column, segments: Mapping[str, Column]
) -> dict[str, Column]:
    """Return a mean aggregate of ``value`` for each segment. Segments may overlap or be empty."""
    return {name: avg(when(condition, value)) for name, condition in segments.items()}


def overall_value(value_col: str, tag_col: str, *group_cols: str) -> Column:
    """Return the group's overall ``value_col`` on each of its per-tag rows.

    Use after grouping by tags from ``add_rollup_tag``, where a null tag marks the rollup row. Each
    window partition has one row per tag, so tag cardinality should be bounded.
    """
    return F.max(when(col(tag_col).isNull(), col(value_col))).over(
        Window.partitionBy(*group_cols)
    )


def moments(metrics: Iterable[str]) -> Column:
    """Return an aggregate struct with ``count``, ``mean`` and ``std_dev`` for each metric.

    ``std_dev`` is the sample standard deviation. It is forced to 0 for constant values, where
    floating-point error from merging partial aggregates could otherwise produce huge z-scores.
    """
    metric_structs = (F.expr(f"""named_struct(
                'count', count({metric}),
                'mean', avg({metric}),
                'std_dev', stddev_samp({metric}) * int(min({metric}) < max({metric}))
            ) AS {metric}""") for metric in metrics)
    return struct(*metric_structs)


def global_moments(df: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Compute ``moments`` over the whole DataFrame as a single row with a ``norms`` column."""
    return df.agg(moments(metrics).alias("norms"))


def z_score(metric: str, stats: Column) -> Column:
    """Return the metric's z-score, or null if it has no variance."""
    return safe_ratio(col(metric) - stats[metric]["mean"], stats[metric]["std_dev"])


def deviation_parts(
    metric_groups: Mapping[str, Sequence[str]], stats: Column
) -> dict[str, Column]:
    """Return the mean absolute z-score for each group of metrics."""
    return {
        name: total(F.abs(z_score(metric, stats)) for metric in metrics) / len(metrics)
        for name, metrics in metric_groups.items()
    }


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(operator.add, columns)


def ranked(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[Column], rank: str
) -> DataFrame:
    """Add a 1-based row number within each group. Intended for small groups only."""
    window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
    return df.withColumn(rank, row_number().over(window).cast("bigint"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column],
    keep: int,
    rank: str,
) -> DataFrame:
    """Return the top ``keep`` rows per group, ranked from 1. Safe for groups of any size.

    Filtering on the uncast row number lets Spark apply the limit before and after the shuffle, so
    each task shuffles at most ``keep`` rows per group.
    """
    window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
    return (
        df.withColumn(rank, row_number().over(window))
        .where(col(rank) <= keep)
        .withColumn(rank, col(rank).cast("bigint"))
    )


def with_runner_up(
    df: DataFrame, group_cols: Sequence[str], rank: str, columns: Sequence[str]
) -> DataFrame:
    """Return each group's top-ranked row, with the second row's ``columns`` as ``runner_up_*``."""
    window = Window.partitionBy(*group_cols).orderBy(rank)
    runner_up_cols = {f"runner_up_{name}": lead(name).over(window) for name in columns}
    return df.withColumns(runner_up_cols).where(col(rank) == 1)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Each task shuffles one row per key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*version_cols))
    return (
        df.groupBy(*key_cols)
        .agg(latest.alias("_latest"))
        .select(*key_cols, "_latest.*")
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With a plain ``withColumn``, the optimizer would inline the expression into downstream filters.
    """
    return df.withColumn(name, explode(array(expr)))
