"""Stage 4: build the five warehouse tables, writing them only if all pass schema validation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, lit

from cardloom.model.specs import STAGING, WAREHOUSE
from cardloom.model.warehouse import TAG_TABLES, card_ranges, tables_from_staging
from cardloom.operators.conform import TableSpec
from cardloom.operators.quality import check_schema
from cardloom.plans.lake import Lake
from cardloom.plans.layers import plan_sorted_overwrites, write_previews
from cardloom.plans.publish import commit_warehouse
from cardloom.session import create_report_df
from cardloom.sources.store import MissingTablesError, Replace

# Tables tracking the last change a refresh applied to each card and set. A full build resets them.
CARD_VERSIONS = "card_versions"
SET_VERSIONS = "set_versions"


class SchemaGateError(ValueError):
    """Raised when tables do not match their declared schemas."""

    def __init__(self, findings: list[dict]):
        super().__init__(f"schema validation failed: {findings}")
        self.findings = findings


def build_warehouse(
    lake: Lake, specs: Mapping[str, TableSpec] = WAREHOUSE
) -> DataFrame:
    """Rebuild the warehouse layer from the saved staging tables and return each table's row count.

    ``specs`` holds the expected table schemas. Published views are updated if the build succeeds.
    """
    staging_store = lake.tables("staging")
    try:
        staging_store.require(STAGING)
    except MissingTablesError as error:
        _report_failure(lake, missing_staging_tables=error.names)
        raise
    staging_tables = {name: staging_store.read(name) for name in STAGING}
    validate_schemas(lake, staging_tables, STAGING)
    tables = tables_from_staging(staging_tables)
    validate_schemas(lake, tables, specs)
    writes = plan_sorted_overwrites(
        tables, specs, TAG_TABLES, card_ranges(staging_tables)
    )
    # The cards table is already sorted by key.
    writes["cards"] = Replace(tables["cards"])
    manifest_entries = commit_warehouse(
        lake, writes, forget=(CARD_VERSIONS, SET_VERSIONS)
    )
    row_counts = {name: entry.base_rows for name, entry in manifest_entries.items()}
    lake.write_report(
        "warehouse", {"schema_validation_passed": True, "row_counts": row_counts}
    )
    write_previews(lake, "warehouse", specs)
    return summarize_warehouse(lake)


def validate_schemas(
    lake: Lake, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> None:
    """Write a failure report and raise ``SchemaGateError`` on any schema mismatch."""
    if findings := check_schema(tables, specs):
        _report_failure(lake, findings=findings)
        raise SchemaGateError(findings)


def summarize_warehouse(lake: Lake) -> DataFrame:
    """Return the row count and distinct ID count of each saved warehouse table."""
    store = lake.tables("warehouse")
    id_dfs = (
        store.read(name).selectExpr(f"'{name}' AS table_name", f"{spec.key[0]} AS id")
        for name, spec in WAREHOUSE.items()
    )
    # Add one placeholder row with a null ID per table so that empty tables appear in the result.
    placeholder_rows = ({"table_name": name} for name in WAREHOUSE)
    placeholder_df = create_report_df(
        lake.spark, placeholder_rows, "table_name string, id string"
    )
    return (
        reduce(DataFrame.union, id_dfs, placeholder_df)
        .groupBy("table_name")
        .agg(
            expr("count(*) - 1 AS row_count"),
            count_distinct("id").alias("distinct_ids"),
        )
        .withColumn("schema_validation_passed", lit(True))
        .coalesce(1)
        .sortWithinPartitions("table_name")
    )


def _report_failure(lake: Lake, **details: list) -> None:
    lake.write_report("warehouse", {"schema_validation_passed": False, **details})
