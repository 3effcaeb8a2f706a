"""Register functions and views in the Spark catalog. All calls are idempotent."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class SqlFunction(NamedTuple):
    """A scalar SQL UDF, which the optimizer inlines at each call site."""

    name: str
    parameters: str
    returns: str
    body: str


def register_sql_functions(
    spark: SparkSession, functions: Iterable[SqlFunction], persistent: bool = False
) -> None:
    """Register the functions for this session and, if ``persistent``, in the default namespace."""
    for name, parameters, return_type, body in functions:
        definition = f"({parameters}) RETURNS {return_type} RETURN {body}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
        if persistent:
            spark.sql(f"CREATE OR REPLACE FUNCTION default.{name}{definition}")


def register_views(
    spark: SparkSession,
    namespace: str,
    location: str,
    views: Mapping[str, str],
    comment: str,
) -> list[str]:
    """Create or replace views in ``namespace``, in order, and return their qualified names."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :path", {"path": location}
    )
    for name, query in views.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{name} COMMENT {comment!r} AS {query}"
        )
    return [f"{namespace}.{name}" for name in views]
