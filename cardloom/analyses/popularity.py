"""Correlations between design features and card popularity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from cardloom.model.catalog import Catalog
from cardloom.model.eras import release_period
from cardloom.operators.joins import lookup_join
from cardloom.operators.running import with_running_total
from cardloom.sources.scratch import materialize

FEATURES = (
    "text_tokens",
    "rulings_count",
    "keyword_count",
    "color_count",
    "mana_value",
    "printings_count",
    "design_complexity_score",
)
_GROUP_COLUMNS = ["release_period", "feature"]


def popularity_correlations(catalog: Catalog) -> DataFrame:
    """Compute Spearman's correlation with popularity rank per era and feature for dated cards.

    Lower ranks are more popular, so a negative correlation means players prefer higher feature
    values. The correlation is null unless both the feature and the rank vary.
    """
    cards_df = materialize(
        catalog.cards.where(
            "first_printing_date IS NOT NULL AND edh_rec_rank IS NOT NULL"
        ).select(release_period(), "card_key", "edh_rec_rank", *FEATURES)
    )
    features_df = cards_df.unpivot(cards_df.columns[:3], FEATURES, "feature", "value")
    non_null_df = ranked_df = features_df.where("value IS NOT NULL")
    for rank_col, value_col in {"x": "value", "y": "edh_rec_rank"}.items():
        ranks_df = _compute_average_ranks(non_null_df, value_col, rank_col)
        join_keys = [*_GROUP_COLUMNS, value_col]
        ranked_df = lookup_join(
            ranked_df, ranks_df.drop("size"), join_keys, ["card_key"], sizes=ranks_df
        )
    # Floating-point error from merging partial aggregates can give equal ranks a nonzero variance.
    both_vary = expr("min(x) < max(x) AND min(y) < max(y)")
    pearson = expr("try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))")
    correlations_df = ranked_df.groupBy(*_GROUP_COLUMNS).agg(
        when(both_vary, pearson).alias("rank_correlation")
    )
    counts_df = features_df.groupBy(*_GROUP_COLUMNS).agg(count("value").alias("cards"))
    return counts_df.join(correlations_df, _GROUP_COLUMNS, "left")


def _compute_average_ranks(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Return the row count (``size``) and average rank of each distinct value per group.

    Ranks do not reset between groups. This adds a constant offset to each group's ranks, which
    does not affect its correlation.
    """
    counts_df = df.groupBy(*_GROUP_COLUMNS, value_col).agg(count("*").alias("size"))
    max_ranks_df = with_running_total(
        counts_df, rank_col, col("size"), [*_GROUP_COLUMNS, value_col]
    )
    return max_ranks_df.withColumn(rank_col, col(rank_col) - (col("size") - 1) / 2)
