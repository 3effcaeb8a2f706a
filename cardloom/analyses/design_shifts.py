"""Change point detection for card design metrics, independent of the predefined eras."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, try_divide

from cardloom.model.catalog import Catalog
from cardloom.operators.aggregates import top_n_per_group

METRICS = {
    "text_tokens": "text_tokens",
    "rulings_count": "rulings_count",
    "design_complexity_score": "design_complexity_score",
    "multicolored": "bigint(is_multi)",
    "multiface": "bigint(face_count > 1)",
}


def design_shift_dates(catalog: Catalog) -> DataFrame:
    """Find the best single change point for each metric, excluding undated cards.

    The chosen date minimizes the squared error around the before and after means, with ties
    broken by earliest date. ``explained_share`` is the fraction of total variance explained by
    the split, or null if the variance is zero.
    """
    sums = ", ".join(
        f"'{name}', sum({sql}), sum({sql} * {sql})" for name, sql in METRICS.items()
    )
    daily_df = (
        catalog.cards.where("first_printing_date IS NOT NULL")
        .groupBy(col("first_printing_date").alias("shift_date"))
        .agg(
            expr("count(*) AS cards"),
            expr(f"stack({len(METRICS)}, {sums}) AS (metric, total, squares)"),
        )
    )
    # Each window partition has only one row per date. Sums stay exact to preserve ties.
    window = Window.partitionBy("metric")
    preceding_window = window.orderBy("shift_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits_df = daily_df.select(
        "metric",
        "shift_date",
        F.sum("cards").over(preceding_window).alias("cards_before"),
        F.sum("total").over(preceding_window).alias("total_before"),
        *(
            F.sum(name).over(window).cast("decimal(38)").alias(name)
            for name in ("total", "squares")
        ),
        F.sum("cards").over(window).alias("cards"),
    ).where("cards_before > 0")
    # The between-group and total sums of squares are both scaled by the card count.
    scaled_diff = expr(
        "double(CAST(total_before AS decimal(38)) * cards - total * cards_before)"
    )
    ss_between = (
        scaled_diff
        * scaled_diff
        / expr("double(cards_before) * (cards - cards_before)")
    )
    ss_total = expr("double(squares * cards - total * total)")
    best_splits_df = top_n_per_group(
        splits_df, ["metric"], [ss_between.desc(), asc("shift_date")], 1, "rank"
    )
    return best_splits_df.select(
        "metric",
        "shift_date",
        "cards_before",
        expr("cards - cards_before AS cards_after"),
        expr("total_before / cards_before AS mean_before"),
        expr("double(total - total_before) / (cards - cards_before) AS mean_after"),
        try_divide(ss_between, ss_total).alias("explained_share"),
    )
