"""Per-set rankings of cards and mechanics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    col,
    count,
    desc,
    explode,
)

from cardloom.functions.nested import add_rollup_tag
from cardloom.functions.numbers import fraction_sort_key
from cardloom.model.catalog import Catalog, explode_set_ids
from cardloom.operators.aggregates import overall_value, top_n_per_group
from cardloom.operators.joins import attach_totals, lookup_join
from cardloom.sources.scratch import materialize


def most_complex_cards_per_set(catalog: Catalog, top: int = 3) -> DataFrame:
    """Return the most complex cards in each set, including reprints."""
    score_col = "design_complexity_score"
    set_cards_df = catalog.designs.select("card_key", score_col, explode_set_ids())
    order_by = [desc(score_col), asc("card_key")]
    top_cards_df = top_n_per_group(
        set_cards_df, ["set_id"], order_by, top, "complexity_rank"
    )
    return catalog.of_kept_sets(top_cards_df).select(
        "set_id", "complexity_rank", "card_key", score_col
    )


def set_signature_mechanics(
    catalog: Catalog, top: int = 3, min_cards: int = 3
) -> DataFrame:
    """Return each set's top mechanics by lift over the catalog-wide rate.

    A single aggregation counts cards per (set, mechanic), per set, per mechanic and overall.
    """
    set_codes = array_distinct(array_compact("printings"))
    counts_df = materialize(
        catalog.designs.withColumn("set_id", explode(add_rollup_tag(set_codes)))
        .withColumn("mechanic", explode(add_rollup_tag(col("keywords"))))
        .groupBy("set_id", "mechanic")
        .agg(count("*").alias("cards"))
    )
    catalog_counts_df = counts_df.where("set_id IS NULL").selectExpr(
        "mechanic", "cards AS catalog_cards"
    )
    set_counts_df = (
        counts_df.where(col("set_id").isNotNull() & (col("cards") >= min_cards))
        .withColumn("pool", overall_value("cards", "mechanic", "set_id"))
        .where("mechanic IS NOT NULL")
    )
    joined_df = lookup_join(
        set_counts_df, catalog_counts_df, ["mechanic"], spread_by=["set_id"]
    )
    # Within a set, lift is proportional to the set's share of the mechanic's cards.
    share_sort_key = fraction_sort_key(col("cards"), col("catalog_cards"))
    order_by = [share_sort_key.desc(), desc("cards"), asc("mechanic")]
    top_mechanics_df = catalog.of_kept_sets(
        top_n_per_group(joined_df, ["set_id"], order_by, top, "signature_rank")
    )
    totals_df = catalog_counts_df.agg(F.max("catalog_cards").alias("all_cards"))
    return attach_totals(top_mechanics_df, totals_df).selectExpr(
        "set_id",
        "signature_rank",
        "mechanic",
        "cards",
        "double(cards) * all_cards / (double(pool) * catalog_cards) AS lift",
    )
