"""Count the later rows that Pareto-dominate each row, without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    row_number,
)

from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import ScratchSpace


def count_later_dominators(
    df: DataFrame,
    key: Sequence[str],
    group: Sequence[str],
    time: str,
    measures: Sequence[str],
) -> DataFrame:
    """Return each row's count of ``dominators`` and their earliest time as ``first_time``.

    A row dominates another in its group if its integer ``time`` is strictly later, none of its
    ``measures`` is lower and at least one is higher. None of these columns may be null.

    Rows with equal values are aggregated into one weighted point. The distinct values of each
    measure form the leaves of a segment tree, where a "greater than" range decomposes into a few
    disjoint subtrees. Each point adds its weight to the node combinations that contain it and
    queries those covering higher values, so every dominator is counted exactly once. The work per
    point is logarithmic in the cardinality of each measure.
    """
    scratch = ScratchSpace(df.sparkSession)
    point_cols = [*group, time, *measures]
    df = scratch.save(df.select(*key, *point_cols))
    points_df = scratch.save(df.groupBy(*point_cols).agg(count("*").alias("weight")))

    node_cols = [f"{measure}_node" for measure in measures]
    indexed_df = points_df
    for measure in measures:
        indexed_df = lookup_join(
            indexed_df,
            _assign_tree_leaves(points_df, group, measure),
            [*group, measure],
            point_cols,
        )
    exploded_df = indexed_df.withColumn("asks", explode(array(lit(True), lit(False))))
    for measure, node_col in zip(measures, node_cols):
        exploded_df = exploded_df.withColumn(node_col, _tree_nodes(measure))
    for node_col in node_cols:
        exploded_df = exploded_df.withColumn(node_col, explode_outer(node_col))

    later_window = (
        Window.partitionBy(*group, *node_cols)
        .orderBy(desc(time))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    counts_df = (
        # Skip combinations where every measure is equal, since ties do not dominate.
        exploded_df.where(" OR ".join(f"{node_col} > 0" for node_col in node_cols))
        .select(
            *point_cols,
            "asks",
            F.sum(expr("if(asks, 0, weight)")).over(later_window).alias("dominators"),
            F.min(expr(f"if(asks, NULL, {time})"))
            .over(later_window)
            .alias("first_time"),
        )
        .where("asks AND dominators > 0")
        .groupBy(*point_cols)
        .agg(
            F.sum("dominators").alias("dominators"),
            F.min("first_time").alias("first_time"),
        )
    )
    return lookup_join(df, counts_df, point_cols, spread_by=key, how="left").selectExpr(
        *key, "coalesce(dominators, 0) AS dominators", "first_time"
    )


def _assign_tree_leaves(
    points_df: DataFrame, group: Sequence[str], measure: str
) -> DataFrame:
    """Assign a leaf index to each distinct value in a group, using binary heap numbering."""
    group_window = Window.partitionBy(*group)
    position = row_number().over(group_window.orderBy(measure)) - 1
    height = length(F.bin(count("*").over(group_window) - 1))
    first_leaf = call_function("shiftleft", lit(1), height)
    values_df = points_df.select(*group, measure).distinct()
    return values_df.withColumn(f"{measure}_leaf", first_leaf + position)


def _tree_nodes(measure: str) -> Column:
    """Return the nodes a point updates or queries; the negated leaf index represents equality.

    Update rows (``asks`` is false) use the right children on the path from the leaf to the root.
    Query rows (``asks`` is true) use the right sibling of each left child on that path.
    """
    leaf_col = f"{measure}_leaf"
    path_sql = f"transform(sequence(0, length(bin({leaf_col})) - 2), level -> shiftright({leaf_col}, level))"
    nodes_sql = f"transform(filter({path_sql}, node -> (node % 2 = 0) = asks), node -> node | 1)"
    return expr(f"array_append({nodes_sql}, -{leaf_col})")
