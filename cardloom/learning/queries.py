"""Entry points that train each model on the source tables in ``data_dir``.

Model artifacts are saved under ``folder``, which defaults to a new shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cardloom.learning import archetypes, card_color, creature_cost, design_year
from cardloom.model.catalog import SourceCatalog
from cardloom.sources.scratch import resolve_output_folder


def set_archetypes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster the sets into six design archetypes."""
    catalog = SourceCatalog.read(spark, data_dir)
    return archetypes.set_archetypes(catalog, resolve_output_folder(spark, folder))


def predict_card_color(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a classifier on older cards and predict the colors of recent ones."""
    catalog = SourceCatalog.read(spark, data_dir)
    return card_color.predict_card_color(catalog, resolve_output_folder(spark, folder))


def creature_cost_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit a linear model that predicts a creature's mana value from its stats."""
    catalog = SourceCatalog.read(spark, data_dir)
    return creature_cost.creature_cost_model(
        catalog, resolve_output_folder(spark, folder)
    )


def estimate_design_year(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit a model on card design features and estimate the year of held-out and undated cards."""
    catalog = SourceCatalog.read(spark, data_dir)
    return design_year.estimate_design_year(
        catalog, resolve_output_folder(spark, folder)
    )
