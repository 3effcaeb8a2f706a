"""Helpers for comparing results with each other or their DuckDB definitions, ignoring row order."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cardloom.sources.schemas import SOURCE_TABLES
from cardloom.sources.tables import table_path
from cardloom.sql_definitions import build_standalone_sql


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps as UTC instants."""
    return df.toArrow().to_pylist()


def index_by_key(
    df: DataFrame, key_column: str, value_column: str | None = None
) -> dict:
    """Map each key to its row, or to its ``value_column`` if given. Keys must be unique."""
    rows = records(df)
    assert len({row[key_column] for row in rows}) == len(rows)
    return {
        row[key_column]: row if value_column is None else row[value_column]
        for row in rows
    }


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        recent_executions = status_store.executionsList().takeRight(50)
        runs = map(recent_executions.apply, range(recent_executions.size()))
        return {run.executionId(): run.physicalPlanDescription() for run in runs}

    plans, prior_plans = [], get_recent_plans()
    yield plans
    plans += [
        plan for run_id, plan in get_recent_plans().items() if run_id not in prior_plans
    ]


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run a SQL definition in DuckDB over the source tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(table_path(data_dir, table))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(table)
        return connection.sql(build_standalone_sql(name)).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    """Assert equal columns (in order) and rows (in any order), with a float tolerance of 1e-9."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert list(got) == list(want)
        assert all(map(_values_match, got.values(), want.values())), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: DataFrame | Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [
            getattr(value, "timestamp", lambda: value)() for value in row.values()
        ]
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6f}" for value in values if isinstance(value, float)
        ]

    return sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=sort_key)


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
