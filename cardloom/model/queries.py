"""Queries that compute each model table and view from the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.functions.nested import sorted_entries
from cardloom.model import staging, warehouse
from cardloom.model.catalog import SourceCatalog
from cardloom.model.eras import register_era_functions
from cardloom.model.scope import card_verdict, set_verdict
from cardloom.model.semantic import CARD_DESIGN, COLOR_MECHANICS, CREATURE_DESIGN
from cardloom.model.specs import (
    FIRST_PRINTING_COLUMNS,
    LEGALITY_COLUMNS,
    ROLLUP_COLUMNS,
)
from cardloom.sources.tables import read_table


def _with_sorted_legalities(cards: DataFrame) -> DataFrame:
    """Convert the legality map to sorted entries so that results can be compared and grouped."""
    return cards.withColumn("legalities", sorted_entries(col("legalities")))


def scope_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every card with its first exclusion reason, or ``kept``."""
    cards = read_table(spark, data_dir, "raw_cards")
    return cards.select("card_key", card_verdict().alias("verdict"))


def scope_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every set record with its exclusion reason, or ``kept``."""
    return read_table(spark, data_dir, "raw_sets").select(
        "code", set_verdict().alias("verdict")
    )


def stage_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten in-scope cards to one typed row each."""
    cards = staging.stage_cards(SourceCatalog.read(spark, data_dir).kept_cards)
    return _with_sorted_legalities(cards)


def stage_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per face of each in-scope card."""
    return staging.stage_faces(SourceCatalog.read(spark, data_dir).kept_cards)


def stage_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keywords of each in-scope card."""
    return staging.stage_keywords(SourceCatalog.read(spark, data_dir).kept_cards)


def stage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the types, supertypes and subtypes of each in-scope face."""
    return staging.stage_types(SourceCatalog.read(spark, data_dir).kept_cards)


def stage_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-scope set records with columns renamed, nulls filled and types cast."""
    return staging.stage_sets(SourceCatalog.read(spark, data_dir).kept_sets)


def core_card_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse faces table: staged faces with numeric stats and flags."""
    return warehouse.build_core_faces(stage_faces(spark, data_dir))


def card_face_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, text size and color structure across each card's faces."""
    return SourceCatalog.read(spark, data_dir).designs.selectExpr(
        "card_key", *ROLLUP_COLUMNS
    )


def card_legality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's format legality and its ruling and printing counts."""
    return SourceCatalog.read(spark, data_dir).designs.selectExpr(
        "card_key", *LEGALITY_COLUMNS
    )


def first_printings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's earliest printing among in-scope sets that have a release date."""
    return SourceCatalog.read(spark, data_dir).cards.selectExpr(
        "card_key", *FIRST_PRINTING_COLUMNS
    )


def core_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse cards table: staged cards with all derived features."""
    catalog = SourceCatalog.read(spark, data_dir)
    return _with_sorted_legalities(
        warehouse.core_cards(catalog.kept_cards, catalog.sets)
    )


def core_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse sets table: in-scope sets, deduplicated by set code."""
    return SourceCatalog.read(spark, data_dir).sets


def release_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the era of each in-scope set, using the same SQL functions as ad hoc queries."""
    register_era_functions(spark)
    sets = SourceCatalog.read(spark, data_dir).sets
    return sets.selectExpr(
        "id AS set_id", "bigint(year(release_date)) AS release_year"
    ).selectExpr(
        "*",
        "analytics_release_period(release_year) AS release_period",
        "analytics_release_period_order(release_year) AS release_period_order",
    )


def card_printings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each printing of an in-scope card in an in-scope set, with the set's attributes."""
    return warehouse.mark_first_printings(
        SourceCatalog.read(spark, data_dir).printings()
    )


def card_design_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card view: year, color structure, type flags and complexity score."""
    return CARD_DESIGN.select(SourceCatalog.read(spark, data_dir).cards)


def creature_design_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the creature view: faces with numeric stats, and their stats per mana."""
    return CREATURE_DESIGN.select(SourceCatalog.read(spark, data_dir).creatures)


def color_mechanics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mechanics view: one row per card and keyword, with the card's year and colors."""
    return COLOR_MECHANICS.select(SourceCatalog.read(spark, data_dir).mechanics)


def set_design_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the set view: cost, complexity, types and colors of the cards printed in each set."""
    return SourceCatalog.read(spark, data_dir).set_profiles
