"""Filtering by named rules, so that every excluded row has a reason."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count, count_if, lit, when

KEPT = "kept"


def first_match(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching exclusion rule, or ``kept`` if none matches."""
    return coalesce(*(when(rule, reason) for reason, rule in rules.items()), lit(KEPT))


def outcome_counts(outcome_col: Column, reasons: Iterable[str]) -> dict[str, Column]:
    """Build the filter report aggregates: total rows, kept rows and excluded rows per reason."""
    counts = {outcome: count_if(outcome_col == outcome) for outcome in (KEPT, *reasons)}
    return {"total": count(lit(1)), **counts}
