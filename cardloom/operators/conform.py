"""Table specifications and helpers to conform a DataFrame to a target schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cardloom.functions.dates import parse_day
from cardloom.functions.numbers import parse_numeric, parse_whole_number, whole_number

# Default values for nulls, by declared type.
_DEFAULTS = {"string": "", "bigint": 0, "boolean": False}

# Conversions that are stricter than a cast, keyed by (stored type, declared type).
_CONVERSIONS = {
    ("double", "bigint"): whole_number,
    ("string", "bigint"): parse_whole_number,
    ("string", "double"): parse_numeric,
    ("string", "date"): parse_day,
}


@dataclass(frozen=True)
class TableSpec:
    """The expected schema and constraints of a table.

    Attributes:
        columns: The data type of each column, in ``DataFrame.dtypes`` format.
        key: Columns that together should form a unique key.
        required: Columns that should be neither null nor empty.
        unfilled: Columns that keep their nulls instead of getting a default.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unfilled: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for a ``DataFrameReader``."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


@cache
def _fill_column(name: str, stored: str, declared: str) -> Column:
    return coalesce(name, lit(_DEFAULTS[declared]).cast(stored))


@cache
def _cast_column(name: str, stored: str, declared: str) -> Column:
    converter = _CONVERSIONS.get((stored, declared))
    return converter(col(name)) if converter else col(name).try_cast(declared)


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill nulls in string, bigint and boolean columns with an empty string, 0 and false."""
    filled_cols = {
        name: _fill_column(name, dtype, spec.columns[name])
        for name, dtype in df.dtypes
        if spec.columns.get(name) in _DEFAULTS and name not in spec.unfilled
    }
    return df.withColumns(filled_cols)


def coerce_types(
    df: DataFrame, spec: TableSpec, failure_flags: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast columns to their declared types; values that fail to cast become null.

    ``failure_flags`` maps each flag column to add to the column whose cast failures it marks.
    """
    cast_cols = {
        name: _cast_column(name, dtype, spec.columns[name])
        for name, dtype in df.dtypes
        if spec.columns.get(name, dtype) != dtype
    }
    flag_cols = {
        flag: col(name).isNotNull() & cast_cols.get(name, col(name)).isNull()
        for flag, name in (failure_flags or {}).items()
    }
    return df.withColumns(cast_cols | flag_cols)


def conform(
    df: DataFrame, spec: TableSpec, failure_flags: Mapping[str, str] | None = None
) -> DataFrame:
    """Fill defaults, then cast, so failed casts stay null. Undeclared columns pass through."""
    return coerce_types(fill_defaults(df, spec), spec, failure_flags)
