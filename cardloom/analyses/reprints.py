"""Analyses of reprints, duplicate designs and overlap between sets."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from cardloom.model.catalog import Catalog, explode_set_ids
from cardloom.model.warehouse import with_first_printing
from cardloom.operators.joins import lookup_join
from cardloom.operators.overlap import find_overlap_components, find_overlapping_groups
from cardloom.sources.scratch import materialize

# Minimum Jaccard similarity between card pools for two sets to count as overlapping.
MIN_SET_OVERLAP = Fraction(1, 4)

_DESIGN_COLUMNS = ("mana_cost", "type", "power", "toughness", "loyalty", "defense")


def functional_reprints(catalog: Catalog) -> DataFrame:
    """Find single-faced cards whose designs differ only by name and map each to the earliest one.

    Designs are compared by SHA-256 hash to avoid shuffling rules text.
    """
    design_json = to_json(array(*_DESIGN_COLUMNS, replace("text", "name", lit("~"))))
    single_faced_df = catalog.faces.where("face_count = 1").select(
        "card_key", "printings", unhex(sha2(design_json, 256)).alias("design")
    )
    cards_df = materialize(
        with_first_printing(single_faced_df, catalog.sets).select(
            "card_key", "design", "first_printing_date"
        )
    )
    sort_key = struct(isnull("first_printing_date"), "first_printing_date", "card_key")
    duplicate_designs_df = (
        cards_df.groupBy("design")
        .agg(
            F.min(sort_key)["card_key"].alias("original_key"),
            count("*").alias("design_cards"),
        )
        .where("design_cards > 1")
    )
    return lookup_join(
        cards_df, duplicate_designs_df, ["design"], spread_by=["card_key"]
    ).select("card_key", "original_key", "design_cards")


def new_card_set_profile(catalog: Catalog) -> DataFrame:
    """Compute the count and mean complexity of new cards and reprints per dated set."""
    dated_sets_df = catalog.sets.where("release_date IS NOT NULL").selectExpr(
        "id AS set_id"
    )
    return (
        catalog.cards.select(
            "first_printing_set", "design_complexity_score", explode_set_ids()
        )
        .withColumn("is_new", expr("set_id <=> first_printing_set"))
        .groupBy("set_id")
        .agg(
            expr("count_if(is_new) AS new_cards"),
            expr("count_if(NOT is_new) AS reprinted_cards"),
            expr("count_if(NOT is_new) / count(*) AS reprint_share"),
            expr(
                "avg(if(is_new, design_complexity_score, NULL)) AS avg_complexity_new"
            ),
            expr(
                "avg(if(is_new, NULL, design_complexity_score)) AS avg_complexity_reprinted"
            ),
        )
        .join(dated_sets_df, "set_id", "left_semi")
    )


def reprint_gaps(catalog: Catalog) -> DataFrame:
    """Compute the first and longest gap in days for each card with multiple release dates."""
    gaps = "transform(slice(days, 2, size(days)), (later, i) -> bigint(datediff(later, days[i])))"
    return (
        catalog.printings(catalog.designs.where("printings_count > 1"))
        .groupBy("card_key")
        .agg(sort_array(collect_set("release_date")).alias("days"))
        .where("size(days) > 1")
        .withColumn("gaps", expr(gaps))
        .selectExpr(
            "card_key",
            "bigint(size(days)) AS release_days",
            "gaps[0] AS first_gap_days",
            "array_max(gaps) AS longest_gap_days",
            "element_at(days, int(array_position(gaps, array_max(gaps)))) AS longest_gap_start",
        )
    )


def set_overlap(catalog: Catalog, threshold: Fraction = MIN_SET_OVERLAP) -> DataFrame:
    """Find pairs of sets whose card pools meet the Jaccard similarity threshold."""
    return find_overlapping_groups(
        *_get_set_memberships(catalog), threshold
    ).selectExpr(
        "group_a AS set_a",
        "group_b AS set_b",
        "size_a AS cards_a",
        "size_b AS cards_b",
        "shared AS shared_cards",
        "shared / (size_a + size_b - shared) AS overlap",
    )


def reprint_lineages(
    catalog: Catalog, threshold: Fraction = MIN_SET_OVERLAP
) -> DataFrame:
    """Assign each set a lineage, defined as its connected component in the set overlap graph."""
    components_df = find_overlap_components(
        *_get_set_memberships(catalog), threshold
    ).toDF("set_id", "lineage_id")
    sizes_df = components_df.groupBy("lineage_id").agg(count("*").alias("lineage_sets"))
    sets_df = catalog.of_kept_sets(catalog.designs.select(explode_set_ids()).distinct())
    return sets_df.join(
        lookup_join(components_df, sizes_df, ["lineage_id"], spread_by=["set_id"]),
        "set_id",
        "left",
    ).selectExpr(
        "set_id",
        "coalesce(lineage_id, set_id) AS lineage_id",
        "coalesce(lineage_sets, 1) AS lineage_sets",
    )


def _get_set_memberships(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    members_df = catalog.designs.selectExpr("card_key AS member", "printings AS groups")
    return members_df, catalog.sets.selectExpr("id AS group")
