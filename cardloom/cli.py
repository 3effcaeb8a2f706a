"""Build, refresh and query a card lake. Each build stage can also run on its own."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardloom.directory import discover_queries
from cardloom.model.catalog import SourceCatalog
from cardloom.plans.export import STANDARD_ANALYSES, export_queries
from cardloom.plans.extract import extract
from cardloom.plans.lake import Lake
from cardloom.plans.profile import profile
from cardloom.plans.publish import publish, count_view_rows
from cardloom.plans.rebuild import STAGES, filter_delivery, rebuild, resume
from cardloom.plans.reconcile import OUTCOMES, reconcile
from cardloom.plans.refresh import refresh
from cardloom.plans.scope_filter import filter_scope
from cardloom.plans.staging import build_staging
from cardloom.plans.warehouse import (
    SchemaGateError,
    build_warehouse,
    summarize_warehouse,
)
from cardloom.session import build_session
from cardloom.sources.archives import read_archive_files
from cardloom.sources.files import read_sql_folder
from cardloom.sources.store import MissingTablesError
from cardloom.sources.tables import read_table

MAX_DISPLAY_ROWS = 100


def _load_archives(
    spark: SparkSession, data: str | None, downloads: str | None
) -> DataFrame:
    if bool(data) == bool(downloads):
        raise SystemExit("give either --data or --downloads")
    if downloads:
        return read_archive_files(spark, downloads)
    return read_table(spark, data, "source_archives")


def _publish_views(lake: Lake, definitions: str | None) -> list[str]:
    views = publish(lake)
    if definitions:
        for statement in read_sql_folder(lake.spark, definitions).values():
            lake.spark.sql(statement)
    return views


def _extract(
    lake: Lake, data: str | None = None, downloads: str | None = None
) -> DataFrame:
    """Verify and unpack archives into the raw layer."""
    outcomes = extract(lake, _load_archives(lake.spark, data, downloads))
    return outcomes.groupBy("dataset", "status").count().orderBy("dataset", "status")


def _filter(lake: Lake, data: str | None = None) -> DataFrame:
    """Apply the scope filter to the raw layer or, with --data, to raw_cards and raw_sets."""
    if not data:
        return filter_delivery(lake)
    catalog = SourceCatalog.read(lake.spark, data)
    return filter_scope(lake, catalog.raw_cards, catalog.raw_sets)


def _publish(lake: Lake, definitions: str | None = None) -> DataFrame:
    """Register the warehouse tables, era functions and semantic views for SQL."""
    return count_view_rows(lake.spark, _publish_views(lake, definitions))


def _rebuild(
    lake: Lake, data: str | None = None, downloads: str | None = None
) -> DataFrame:
    """Run all five stages."""
    rebuild(lake, _load_archives(lake.spark, data, downloads))
    return summarize_warehouse(lake)


def _resume(lake: Lake, stage: str) -> DataFrame:
    """Resume an interrupted build from the given stage."""
    resume(lake, stage)
    return summarize_warehouse(lake)


def _refresh(lake: Lake, data: str) -> DataFrame:
    """Apply card_feed and set_feed to the warehouse, and republish it."""
    refresh(
        lake,
        *(read_table(lake.spark, data, feed) for feed in ("card_feed", "set_feed")),
    )
    publish(lake)
    return summarize_warehouse(lake)


def _reconcile(lake: Lake) -> DataFrame:
    """Reconcile source records with the warehouse, and fail if any are missing or duplicated."""
    return reconcile(lake).groupBy("dataset", "status").sum("records", *OUTCOMES)


def _export(
    lake: Lake, queries: str | None = None, definitions: str | None = None
) -> DataFrame:
    """Export the seven standard analyses, and any saved SQL, as CSV."""
    _publish_views(lake, definitions)
    saved_queries = read_sql_folder(lake.spark, queries) if queries else {}
    export_log = export_queries(lake, STANDARD_ANALYSES | saved_queries)
    return export_log.select("query_name", "success", "row_count", "output_path")


def _sql(lake: Lake, statement: str, definitions: str | None = None) -> DataFrame:
    """Run Spark SQL over the published views."""
    _publish_views(lake, definitions)
    return lake.spark.sql(statement)


def _query(
    spark: SparkSession,
    name: str,
    data: str,
    folder: str | None = None,
    out: str | None = None,
) -> DataFrame | None:
    """Run a built-in query, model or stream on the source tables."""
    query = discover_queries()[name]
    if folder and "folder" not in inspect.signature(query).parameters:
        raise SystemExit(f"{name} takes no --folder")
    result = query(spark, data, folder) if folder else query(spark, data)
    if not out:
        return result
    result.write.parquet(out)
    return None


def _list() -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{_get_doc_summary(query)}")


COMMANDS = {
    "extract": _extract,
    "filter": _filter,
    "staging": build_staging,
    "warehouse": build_warehouse,
    "publish": _publish,
    "rebuild": _rebuild,
    "resume": _resume,
    "refresh": _refresh,
    "reconcile": _reconcile,
    "profile": profile,
    "export": _export,
    "sql": _sql,
    "query": _query,
    "list": _list,
}

# CLI arguments are derived from each handler's signature; parameters with a default are optional.
_OPTION_HELP = {
    "lake": "the folder that holds the layers",
    "data": "the folder that holds the source tables",
    "downloads": "a folder of cards/*.xz and sets/*.xz, each with a .sha256 file",
    "queries": "a folder of .sql files, each with one query",
    "definitions": "a folder of .sql files that create your own functions and views",
    "folder": "where the query saves its tables or its model; streams and merges resume there",
    "out": "a new folder to save the result in, as Parquet, instead of showing it",
}
_POSITIONAL_ARGS = {
    "stage": {"choices": list(STAGES)},
    "statement": {},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, handler in COMMANDS.items():
        subparser = subparsers.add_parser(command, help=_get_doc_summary(handler))
        for name, parameter in inspect.signature(handler).parameters.items():
            if name in _POSITIONAL_ARGS:
                subparser.add_argument(name, **_POSITIONAL_ARGS[name])
            elif name in _OPTION_HELP:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name}", required=required, help=_OPTION_HELP[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    arguments = vars(_build_parser().parse_args(argv))
    handler = COMMANDS[arguments.pop("command")]
    if "lake" in arguments:
        arguments["lake"] = Lake(build_session(), arguments["lake"])
    elif "spark" in inspect.signature(handler).parameters:
        arguments["spark"] = build_session()
    try:
        result = handler(**arguments)
    except (
        FileExistsError,
        FileNotFoundError,
        MissingTablesError,
        SchemaGateError,
    ) as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=80)
