"""Stage 5: expose the warehouse tables, era functions and semantic views to SQL."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cardloom.model.eras import register_era_functions
from cardloom.model.semantic import view_definitions
from cardloom.model.specs import WAREHOUSE
from cardloom.plans.lake import Lake
from cardloom.sources import files
from cardloom.sources.store import PlannedWrite, ManifestEntry, TableStore
from cardloom.sources.views import register_views


def publish(lake: Lake, core: str = "core", analytics: str = "analytics") -> list[str]:
    """Register warehouse views in the core and analytics namespaces and return the view names.

    No data is copied. If a table is missing, nothing is published. The views are updated by every
    subsequent build and refresh that uses the same Spark catalog.
    """
    spark = lake.spark
    store = lake.tables("warehouse")
    store.require(WAREHOUSE)
    namespaces = sorted({core, *_published_namespaces(store)})
    files.write_report(
        spark, _published_namespaces_path(store), {"namespaces": namespaces}
    )
    register_era_functions(spark, persistent=True)
    core_views = _register_table_views(lake, store, core)
    location = lake.path("namespaces", analytics)
    return core_views + register_views(
        spark, analytics, location, view_definitions(core), store.root
    )


def commit_warehouse(
    lake: Lake, writes: Mapping[str, PlannedWrite], forget: Iterable[str] = ()
) -> dict[str, ManifestEntry]:
    """Commit writes to the warehouse and repoint its published views to the new files.

    Stale views left by an interrupted job are repointed first, because the commit is about to
    overwrite the files they read.
    """
    store = lake.tables("warehouse")
    _move_views(lake, store)
    manifest_entries = store.commit(writes, forget=forget)
    _move_views(lake, store)
    return manifest_entries


def _register_table_views(lake: Lake, store: TableStore, core: str) -> list[str]:
    view_queries = {name: store.select_sql(name) for name in WAREHOUSE}
    return register_views(
        lake.spark, core, lake.path("namespaces", core), view_queries, store.root
    )


def _move_views(lake: Lake, store: TableStore) -> None:
    """Repoint published views, skipping those whose comment shows another lake now owns them."""
    catalog = lake.spark.catalog
    for core in _published_namespaces(store):
        view = f"{core}.cards"
        if (
            catalog.tableExists(view)
            and catalog.getTable(view).description == store.root
        ):
            _register_table_views(lake, store, core)


def _published_namespaces(store: TableStore) -> list[str]:
    """Return the namespaces in which the warehouse tables have been published."""
    if not files.exists(store.spark, _published_namespaces_path(store)):
        return []
    return json.loads(files.read_text(store.spark, _published_namespaces_path(store)))[
        "namespaces"
    ]


def _published_namespaces_path(store: TableStore) -> str:
    return f"{store.root}/published.json"


def count_view_rows(spark: SparkSession, views: list[str]) -> DataFrame:
    """Return the row count of each view."""
    count_queries = (
        f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}"
        for view in views
    )
    return spark.sql(" UNION ALL ".join(count_queries))
