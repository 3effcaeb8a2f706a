"""Column expressions and SQL functions for the seven release eras.

Era labels sort chronologically. A null year maps to the last era.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, when

from cardloom.sources.views import SqlFunction, register_sql_functions

# The first year of each era.
ERA_STARTS = (1993, 1996, 2001, 2006, 2011, 2016, 2021)
ERA_LABELS = (
    *(f"{start}-{next_start - 1}" for start, next_start in pairwise(ERA_STARTS)),
    f"{ERA_STARTS[-1]}-Present",
)


def _era_case_sql(year: str, results: Sequence[str]) -> str:
    cases = (
        f"WHEN {year} < {end} THEN {result}"
        for end, result in zip(ERA_STARTS[1:], results)
    )
    return f"CASE {' '.join(cases)} ELSE {results[-1]} END"


def _label_sql(year: str) -> str:
    return _era_case_sql(year, [f"'{label}'" for label in ERA_LABELS])


def _order_sql(year: str) -> str:
    return _era_case_sql(
        year, [f"{ordinal}L" for ordinal, _ in enumerate(ERA_LABELS, start=1)]
    )


ERA_FUNCTIONS = (
    SqlFunction("analytics_release_period", "yr BIGINT", "STRING", _label_sql("yr")),
    SqlFunction(
        "analytics_release_period_order", "yr BIGINT", "BIGINT", _order_sql("yr")
    ),
)


def release_period(
    year: str = "first_printing_year", undated: str | None = None
) -> Column:
    """Map a SQL year expression to its era, as ``release_period``; ``undated`` labels nulls."""
    era = expr(_label_sql(year))
    if undated is not None:
        era = when(expr(year).isNull(), undated).otherwise(era)
    return era.alias("release_period")


def register_era_functions(spark: SparkSession, persistent: bool = False) -> None:
    """Register the SQL functions that return an era's label and sort order."""
    register_sql_functions(spark, ERA_FUNCTIONS, persistent)
