"""Power creep analyses: creature stats relative to mana cost over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardloom.functions.numbers import round_places
from cardloom.model.catalog import Catalog
from cardloom.model.eras import release_period
from cardloom.model.vocabulary import COLOR_FLAGS, COLORS
from cardloom.operators.aggregates import conditional_means, total
from cardloom.operators.dominance import count_later_dominators


def creature_stat_efficiency_trend(catalog: Catalog) -> DataFrame:
    """Compute mean stats per mana of fixed-cost creatures per era, overall and by color."""
    segments = {
        "all_creatures": lit(True),
        **{color: col(f"is_{color}") for color in (*COLORS, "colorless")},
    }
    means = conditional_means(col("stat_efficiency"), segments)
    aggs = (
        round_places(means[name], 2).alias(f"avg_stat_efficiency_{name}")
        for name in means
    )
    fixed_cost_df = catalog.creatures.where("NOT has_variable_mana_cost")
    return fixed_cost_df.groupBy(release_period()).agg(*aggs)


def get_comparable_creatures(catalog: Catalog) -> DataFrame:
    """Return creature faces with a known first printing year and a fixed mana cost."""
    return catalog.creatures.where(
        "first_printing_year IS NOT NULL AND NOT has_variable_mana_cost"
    )


def outclassed_creatures(catalog: Catalog) -> DataFrame:
    """Count the later faces that dominate each creature face and find the first year one does.

    Uses Pareto dominance among faces with the same colors: equal or lower cost, equal or higher
    power and toughness, and strictly better on at least one of the three.
    """
    color_mask = total(
        col(flag).cast("int") * 2**bit for bit, flag in enumerate(COLOR_FLAGS)
    )
    faces_df = get_comparable_creatures(catalog).withColumns(
        {"color_mix": color_mask, "cheapness": -col("mana_value")}
    )
    return count_later_dominators(
        faces_df,
        key=["card_key", "face_index"],
        group=["color_mix"],
        time="first_printing_year",
        measures=["cheapness", "power", "toughness"],
    ).withColumnsRenamed(
        {"dominators": "outclassed_by", "first_time": "first_outclassed_year"}
    )
