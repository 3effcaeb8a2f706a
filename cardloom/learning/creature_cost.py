"""Regress mana value on creature stats, to find undercosted designs and measure power creep."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardloom.analyses.creatures import get_comparable_creatures
from cardloom.functions.nested import count_true_flags
from cardloom.model.catalog import Catalog
from cardloom.model.eras import ERA_STARTS
from cardloom.model.vocabulary import COLOR_FLAGS
from cardloom.operators.regression import fit_least_squares
from cardloom.sources import files
from cardloom.sources.scratch import materialize

FEATURE_COLUMNS = (
    "power",
    "toughness",
    "face_colors",
    "keyword_count",
    "years_since_start",
)


def creature_cost_model(catalog: Catalog, folder: str) -> DataFrame:
    """Return the actual and predicted mana value of each dated, fixed-cost creature face.

    The linear model's coefficients and error are saved under ``folder``. The ``years_since_start``
    coefficient measures power creep: the yearly change in mana value for the same stats.
    """
    derived_features = {
        "face_colors": count_true_flags(map(col, COLOR_FLAGS)),
        "years_since_start": col("first_printing_year") - ERA_STARTS[0],
    }
    output_columns = ("card_key", "face_index", "mana_value")
    faces = materialize(
        get_comparable_creatures(catalog)
        .withColumns(derived_features)
        .select(*output_columns, *FEATURE_COLUMNS)
    )
    model = fit_least_squares(faces, FEATURE_COLUMNS, "mana_value")
    files.write_report(faces.sparkSession, f"{folder}/model.json", asdict(model))
    return faces.select(
        *output_columns, model.prediction().alias("expected_mana_value")
    )
