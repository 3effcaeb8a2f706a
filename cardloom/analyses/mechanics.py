"""Analyses of mechanic usage over time and mechanic co-occurrence."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    lag,
    lower,
    max_by,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from cardloom.functions.nested import flags_to_labels, prefix_tags, add_rollup_tag
from cardloom.model.catalog import Catalog
from cardloom.model.vocabulary import COLOR_FLAGS
from cardloom.operators.aggregates import overall_value
from cardloom.operators.graphs import page_rank
from cardloom.session import create_report_df
from cardloom.sources.scratch import ScratchSpace


def mechanic_lifecycle(catalog: Catalog) -> DataFrame:
    """Return each mechanic's first, peak and last year on new cards, and its longest usage gap."""
    year = col("first_printing_year")
    previous_year = lag(year).over(Window.partitionBy("mechanic").orderBy(year))
    return (
        catalog.mechanics.where(year.isNotNull())
        .groupBy("mechanic", year)
        .agg(count("*").alias("in_year"))
        .withColumn("rest", year - previous_year - 1)
        .groupBy("mechanic")
        .agg(
            F.sum("in_year").alias("cards"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            count("*").alias("active_years"),
            max_by(year, struct("in_year", -year)).alias("peak_year"),
            F.max("in_year").alias("peak_cards"),
            zeroifnull(F.max("rest")).alias("longest_rest_years"),
        )
    )


def _count_cooccurrences(keywords_df: DataFrame) -> DataFrame:
    """Count cards per pair of tags in the ``keywords`` array. A null tag pairs with every tag.

    Cards are pre-aggregated by keyword list, so pairs are generated once per distinct list.
    """
    return (
        keywords_df.groupBy(sort_array("keywords").alias("keywords"))
        .count()
        .withColumn("mechanic_a", explode("keywords"))
        .withColumn("mechanic_b", explode("keywords"))
        .where("(mechanic_a < mechanic_b) IS NOT FALSE")
        .groupBy("mechanic_a", "mechanic_b")
        .agg(F.sum("count").alias("cards_with_both"))
    )


def mechanic_pairs(catalog: Catalog) -> DataFrame:
    """Compute card counts and lift for each pair of co-occurring mechanics."""
    lift = expr(
        "double(cards_with_both) * cards / (double(cards_with_a) * cards_with_b)"
    )
    return (
        _count_cooccurrences(
            catalog.designs.select(add_rollup_tag(col("keywords")).alias("keywords"))
        )
        .withColumn(
            "cards_with_a", overall_value("cards_with_both", "mechanic_b", "mechanic_a")
        )
        .withColumn(
            "cards_with_b", overall_value("cards_with_both", "mechanic_a", "mechanic_b")
        )
        .withColumn("cards", overall_value("cards_with_a", "mechanic_a", "mechanic_b"))
        .where("mechanic_a < mechanic_b")
        .withColumn("lift", lift)
        .drop("cards")
    )


def mechanic_centrality(catalog: Catalog) -> DataFrame:
    """Compute PageRank on the mechanic co-occurrence graph, weighted by shared card count."""
    edges_df = _count_cooccurrences(catalog.designs.select("keywords")).selectExpr(
        "stack(2, mechanic_a, mechanic_b, mechanic_b, mechanic_a) AS (source, target)",
        "cards_with_both AS weight",
    )
    return page_rank(edges_df).toDF("mechanic", "neighbors", "centrality")


def frequent_trait_sets(
    catalog: Catalog, min_cards: int = 5, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Mine frequent itemsets of colors, types and keywords with parallel FP-growth."""
    spark = catalog.designs.sparkSession
    traits = concat(
        flags_to_labels(
            {f"color:{code}": col(flag) for flag, code in COLOR_FLAGS.items()}
        ),
        prefix_tags(array_distinct(transform("types", lower)), "type:"),
        prefix_tags(col("keywords"), "keyword:"),
    )
    baskets_df, metrics = ScratchSpace(spark).save_measured(
        catalog.designs.select(traits.alias("items"))
    )
    card_count = metrics["row_count"]
    min_count = max(min_cards, math.ceil(min_share * card_count), 1)
    if card_count < min_count:
        return create_report_df(
            spark, [], "traits array<string>, cards bigint, support double"
        )
    # MLlib uses ceil(minSupport * card_count); subtracting 0.5 makes that exactly min_count.
    itemsets_df = (
        FPGrowth(minSupport=(min_count - 0.5) / card_count).fit(baskets_df).freqItemsets
    )
    return itemsets_df.where("size(items) > 1").select(
        sort_array("items").alias("traits"),
        col("freq").alias("cards"),
        (col("freq") / card_count).alias("support"),
    )
