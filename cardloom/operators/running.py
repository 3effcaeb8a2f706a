"""Global running totals that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cardloom.sources.scratch import materialize


def with_running_total(
    df: DataFrame, name: str, value: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` by ``order``, which must have no ties.

    Rows are range-partitioned and materialized. Each partition is summed by one task, and only
    the partition totals, one row each, go through a global window.
    """
    partitioned_df = df.withColumn("_value", value).repartitionByRange(*order)
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    value_sum = F.sum("_value")
    offsets_df = partitioned_df.groupBy("_range").agg(
        (F.sum(value_sum).over(Window.orderBy("_range")) - value_sum).alias("_before")
    )
    local_sums_df = partitioned_df.withColumn(
        name, value_sum.over(Window.partitionBy("_range").orderBy(*order))
    )
    totals_df = local_sums_df.join(offsets_df, "_range").withColumn(
        name, col(name) + col("_before")
    )
    return totals_df.drop("_range", "_value", "_before")
