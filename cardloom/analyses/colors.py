"""Analyses of how mechanics are distributed across colors, based on monocolored cards.

Card counts are pre-aggregated per mechanic before any shuffle; all later steps use those counts.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lag,
)

from cardloom.functions.nested import add_rollup_tag
from cardloom.functions.numbers import round_places, safe_ratio
from cardloom.model.catalog import Catalog
from cardloom.model.eras import release_period
from cardloom.model.vocabulary import COLORS
from cardloom.operators.aggregates import ranked, with_runner_up, total
from cardloom.operators.joins import attach_totals

# Minimum number of monocolored cards for a mechanic to be considered common.
MIN_MECHANIC_CARDS = 50


def _mono_color_count_aggs() -> list[Column]:
    """Return one aggregate per color that counts its monocolored cards, aliased to the color."""
    return [
        expr(f"count_if(color_count = 1 AND is_{color}) AS {color}") for color in COLORS
    ]


def _total_mono_cards() -> Column:
    return total(map(col, COLORS))


def _unpivot_and_rank_colors(
    counts_df: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Unpivot the five color counts into rows and rank them by card count, then color name."""
    counts_df = counts_df.withColumn("mono_cards", _total_mono_cards())
    id_cols = [name for name in counts_df.columns if name not in COLORS]
    color_cols = [col(color).alias(color.title()) for color in COLORS]
    unpivoted_df = counts_df.unpivot(id_cols, color_cols, "color", "cards")
    shares_df = unpivoted_df.withColumn("share", expr("cards / mono_cards"))
    return ranked(
        shares_df, partition_cols, [desc("cards"), asc("color")], "color_rank"
    )


def _rank_common_mechanic_colors(catalog: Catalog, min_cards: int) -> DataFrame:
    counts_df = (
        catalog.designs.withColumn("mechanic", explode("keywords"))
        .groupBy("mechanic")
        .agg(count("*").alias("all_cards"), *_mono_color_count_aggs())
        .where(_total_mono_cards() >= max(min_cards, 1))
    )
    return _unpivot_and_rank_colors(counts_df, ["mechanic"])


def _count_mono_cards_by_era(catalog: Catalog) -> DataFrame:
    mono_df = catalog.mechanics.where("color_category = 'Monocolored'")
    return mono_df.groupBy("mechanic", release_period()).agg(*_mono_color_count_aggs())


def mechanic_frequency_by_color(catalog: Catalog, top: int = 20) -> DataFrame:
    """Return the most frequent mechanics and the percentage of each color's cards with them."""
    counts_df = (
        catalog.designs.withColumn("mechanic", explode(add_rollup_tag(col("keywords"))))
        .groupBy("mechanic")
        .agg(*_mono_color_count_aggs())
    )
    # The rollup row (null mechanic) counts all cards, so each color's maximum is its total.
    totals_df = counts_df.agg(*(F.max(color).alias(f"all_{color}") for color in COLORS))

    def color_percentage(color: str) -> Column:
        percentage = safe_ratio(col(color) * 100.0, col(f"all_{color}"))
        return round_places(percentage, 1).alias(f"percent_mono_{color}_cards")

    # Filter out the rollup row after the limit so both uses of counts_df share one scan.
    count_col = "mono_colored_cards_with_mechanic"
    return (
        attach_totals(counts_df, totals_df)
        .select(
            "mechanic",
            *map(color_percentage, COLORS),
            _total_mono_cards().alias(count_col),
        )
        .orderBy(isnull("mechanic"), desc(count_col), "mechanic")
        .limit(top)
        .where(f"mechanic IS NOT NULL AND {count_col} > 0")
    )


def mechanic_color_shares(
    catalog: Catalog, min_cards: int = MIN_MECHANIC_CARDS
) -> DataFrame:
    """Rank all five colors by their share of each common mechanic's cards."""
    return _rank_common_mechanic_colors(catalog, min_cards).select(
        "mechanic", "color", "cards", "share", "color_rank"
    )


def mechanic_color_concentration(
    catalog: Catalog, min_cards: int = MIN_MECHANIC_CARDS
) -> DataFrame:
    """Return each common mechanic's top two colors and the gap between their rounded shares."""
    ranked_df = _rank_common_mechanic_colors(catalog, min_cards)
    top_share = round_places(col("share"), 3)
    runner_up_share = round_places(col("runner_up_share"), 3)
    return with_runner_up(
        ranked_df, ["mechanic"], "color_rank", ["color", "share"]
    ).select(
        "mechanic",
        col("color").alias("dominant_color"),
        top_share.alias("dominant_concentration"),
        "runner_up_color",
        runner_up_share.alias("runner_up_concentration"),
        round_places(top_share - runner_up_share, 3).alias("concentration_gap"),
        col("mono_cards").alias("mono_colored_cards_with_mechanic"),
        col("all_cards").alias("total_cards_with_mechanic"),
    )


def mechanic_color_drift(
    catalog: Catalog, min_cards: int = MIN_MECHANIC_CARDS
) -> DataFrame:
    """Return each common mechanic's dominant color per era and flag changes between eras."""
    window = Window.partitionBy("mechanic")
    return (
        _unpivot_and_rank_colors(
            _count_mono_cards_by_era(catalog), ["mechanic", "release_period"]
        )
        .where("color_rank = 1")
        .withColumn("ever", F.sum("mono_cards").over(window))
        .withColumn(
            "previous_color", lag("color").over(window.orderBy("release_period"))
        )
        .where(col("ever") >= min_cards)
        .selectExpr(
            "mechanic",
            "release_period",
            "mono_cards AS cards",
            "color AS dominant_color",
            "share AS dominant_share",
            "previous_color",
            "(color <> previous_color) IS TRUE AS color_changed",
        )
    )


def color_distinctness(catalog: Catalog) -> DataFrame:
    """Compute the cosine similarity of per-mechanic card counts for each era and color pair."""

    def dot(a: str, b: str) -> str:
        return f"sum(double({a}) * {b})"

    pair_aggs = (expr(f"""named_struct(
                'color_a', '{a.title()}',
                'color_b', '{b.title()}',
                'shared_mechanics', count_if({a} > 0 AND {b} > 0),
                'similarity', try_divide({dot(a, b)}, sqrt({dot(a, a)} * {dot(b, b)}))
            )""") for a, b in combinations(sorted(COLORS), 2))
    return (
        _count_mono_cards_by_era(catalog)
        .groupBy("release_period")
        .agg(array(*pair_aggs).alias("pairs"))
        .select("release_period", inline("pairs"))
        .where("similarity IS NOT NULL")
    )
