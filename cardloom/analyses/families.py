"""Product families: a main set with the promotional and companion sets that descend from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnull, when

from cardloom.model.catalog import Catalog, explode_set_ids
from cardloom.operators.graphs import resolve_roots
from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import materialize


def set_family_roots(raw_sets_df: DataFrame) -> DataFrame:
    """Resolve the root, depth and hierarchy status of every set, including out-of-scope sets."""
    edges_df = raw_sets_df.selectExpr(
        "code AS node", "parent_code AS parent"
    ).distinct()
    status = (
        when(isnull("root"), "cyclic")
        .when(isnull("root_parent"), "rooted")
        .otherwise("orphaned")
    )
    roots_df = resolve_roots(edges_df).withColumn("status", status)
    return roots_df.selectExpr("node AS code", "root AS root_code", "depth", "status")


def set_family_profile(catalog: Catalog, raw_sets_df: DataFrame) -> DataFrame:
    """Aggregate set count, distinct cards, mean complexity and release date range per family.

    The hierarchy is resolved from ``raw_sets_df`` because intermediate sets may be out of scope.
    A set whose parent chain contains a cycle is treated as its own family.
    """
    families_df = (
        set_family_roots(raw_sets_df)
        .selectExpr("code AS set_id", "coalesce(root_code, code) AS family_code")
        .join(catalog.sets.selectExpr("id AS set_id", "release_date"), "set_id")
    )
    card_cols = ["card_key", "design_complexity_score"]
    set_cols = ["set_id", "release_date"]
    set_cards_df = catalog.designs.select(*card_cols, explode_set_ids())
    # Grouping sets deduplicate both the cards and the sets of each family in a single shuffle.
    grouping_sets = [["family_code", *card_cols], ["family_code", *set_cols]]
    return (
        lookup_join(
            set_cards_df, materialize(families_df), ["set_id"], spread_by=["card_key"]
        )
        .groupingSets(grouping_sets, "family_code", *card_cols, *set_cols)
        .count()
        .groupBy("family_code")
        .agg(
            count("set_id").alias("set_count"),
            count("card_key").alias("cards"),
            avg("design_complexity_score").alias("avg_complexity_score"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
        )
    )
