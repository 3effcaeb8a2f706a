"""Trailing window statistics for tables with any number of rows per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    sqrt,
    struct,
    unix_date,
)

from cardloom.functions.numbers import safe_ratio


def trailing_moments(
    df: DataFrame, date_col: str, metrics: Sequence[str], days: int
) -> DataFrame:
    """For each date in the input, compute statistics over the rows 1 to ``days`` days earlier.

    The result has the date, ``earlier_rows`` and ``norms`` with each metric's ``mean`` and sample
    ``std_dev``. Rows are pre-aggregated by day, then partitioned into blocks of ``days`` days. Each
    day is replicated into the next block as lookback data, so no window partition holds more than
    ``2 * days`` daily aggregates.
    """
    daily_df = (
        df.where(col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(F.count("*").alias("rows"), *(_day_summary(metric) for metric in metrics))
        .withColumn("day", unix_date(date_col))
        .withColumn("own_block", floor(col("day") / days))
        .withColumn("block", explode(array(col("own_block"), col("own_block") + 1)))
    )
    block_window = Window.partitionBy("block")
    trailing_window = block_window.orderBy("day").rangeBetween(-days, -1)
    # Center on a typical value before squaring, so large values do not cost the variance precision.
    centers = {
        f"{metric}_center": percentile_approx(f"{metric}.mean", 0.5, 100).over(
            block_window
        )
        for metric in metrics
    }
    return (
        daily_df.withColumns(centers)
        .withColumns(
            {
                "earlier_rows": coalesce(F.sum("rows").over(trailing_window), lit(0)),
                "norms": struct(
                    *(_pooled_moments(metric, trailing_window) for metric in metrics)
                ),
            }
        )
        .where("block = own_block")
        .select(date_col, "earlier_rows", "norms")
    )


def _day_summary(metric: str) -> Column:
    return expr(f"""named_struct(
            'count', count({metric}), 'mean', avg({metric}), 'variance', var_pop({metric}),
            'low', min({metric}), 'high', max({metric})
        ) AS {metric}""")


def _pooled_moments(metric: str, window: WindowSpec) -> Column:
    daily = col(metric)
    center = col(f"{metric}_center")
    offset = daily["mean"] - center
    count = F.sum(daily["count"]).over(window)
    mean_offset = safe_ratio(F.sum(daily["count"] * offset).over(window), count)
    sum_squares = F.sum(daily["count"] * (daily["variance"] + offset * offset)).over(
        window
    )
    variance = safe_ratio(sum_squares - count * mean_offset * mean_offset, count - 1)
    has_variance = F.min(daily["low"]).over(window) < F.max(daily["high"]).over(window)
    std_dev = sqrt(F.abs(variance)) * has_variance.cast("int")
    return struct((center + mean_offset).alias("mean"), std_dev.alias("std_dev")).alias(
        metric
    )
