"""Run saved queries against the published views and export each result as CSV."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    desc_nulls_last,
    zeroifnull,
)

from cardloom.analyses import colors, creatures, set_norms, trends
from cardloom.model.catalog import Catalog, PublishedCatalog
from cardloom.plans.lake import Lake
from cardloom.session import run_parallel_by_key, create_report_df
from cardloom.sources.csv_bundle import (
    read_result,
    render_csv,
    require_replaceable,
    result_folder,
    write_bundle,
)
from cardloom.sources.scratch import ScratchSpace

# A Spark SQL string, or a function that takes the published catalog.
SavedQuery = str | Callable[[Catalog], DataFrame]

STANDARD_ANALYSES: dict[str, SavedQuery] = {
    "01_design_complexity_trend": lambda catalog: (
        trends.design_complexity_trend(catalog).orderBy("release_period")
    ),
    "02_keyword_density_trend": lambda catalog: (
        trends.keyword_density_trend(catalog).orderBy(
            desc_nulls_last("card_type_category"), "release_period"
        )
    ),
    "03_creature_stat_efficiency_trend": lambda catalog: (
        creatures.creature_stat_efficiency_trend(catalog).orderBy("release_period")
    ),
    "04_mechanic_frequency_by_color": colors.mechanic_frequency_by_color,
    "05_mechanic_color_concentration": lambda catalog: (
        colors.mechanic_color_concentration(catalog).orderBy(
            desc("concentration_gap"), desc("total_cards_with_mechanic"), "mechanic"
        )
    ),
    "06_expansion_set_design_profile": lambda catalog: (
        set_norms.expansion_set_design_profile(catalog).orderBy(
            asc_nulls_last("release_year"), "set_name"
        )
    ),
    "07_set_outliers": set_norms.set_outliers,
}

_RESULTS_PATH_PARTS = ("exports", "results")
_FOLDER_NAME_PATTERN = re.compile(r"\w[\w -]*")
_RUN_LOG_SCHEMA = (
    "query_name string, success boolean, row_count bigint, result_columns string,"
    " output_path string, error string"
)
_CONTROL_TOTALS_SCHEMA = (
    "query_name string, output_path string, row_count bigint, control_total bigint"
)


class _ExportCatalog(PublishedCatalog):
    """A published catalog that materializes the set profiles once for all queries in a run.

    That view has only one row per set, but requires a full scan of the printings.
    """

    def __init__(self, spark: SparkSession, scratch: ScratchSpace):
        super().__init__(spark)
        self._scratch = scratch

    @cached_property
    def set_profiles(self) -> DataFrame:
        return self._scratch.save(super().set_profiles)


def export_path(lake: Lake, name: str) -> str:
    """Return the folder of a query's latest result. The path is stable across runs."""
    return result_folder(lake.path(*_RESULTS_PATH_PARTS), name)


def read_export(lake: Lake, name: str) -> DataFrame | None:
    """Read a query's latest result as strings, or return None if the last run did not export it."""
    return read_result(lake.spark, lake.path(*_RESULTS_PATH_PARTS), name)


def export_queries(lake: Lake, queries: Mapping[str, SavedQuery]) -> DataFrame:
    """Export each query to its ``export_path``, then save and return the run log.

    Queries are submitted and logged in name order, and run in parallel. A failure is logged and
    does not stop the others. Previous results stay readable until all queries have ended. A single
    write then overwrites them all, leaving no stale output from failed or removed queries. During
    that write, or if it is interrupted, the saved log is not ``finished`` and lists no output.
    """
    if invalid_names := [
        name for name in queries if not _FOLDER_NAME_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"a query's name becomes a folder name, so cannot be any of {invalid_names}"
        )
    require_replaceable(lake.spark, lake.path(*_RESULTS_PATH_PARTS))
    log = {name: {"query_name": name, "success": False} for name in sorted(queries)}
    run_info = {
        "total_queries": len(log),
        "timestamp": datetime.now(UTC).isoformat(timespec="seconds"),
    }
    results, rendered = {}, {}
    with ScratchSpace(lake.spark) as scratch:
        catalog = _ExportCatalog(lake.spark, scratch)
        for name in log:
            query = queries[name]
            with _record_failure(log[name]):
                results[name] = (
                    lake.spark.sql(query) if isinstance(query, str) else query(catalog)
                )

        def render_result(name: str) -> None:
            with _record_failure(log[name]):
                rendered[name] = render_csv(results[name], scratch)

        run_parallel_by_key(lake.spark, results, render_result)
        lake.write_report(
            "exports", run_info | {"finished": False, "results": list(log.values())}
        )
        write_bundle(lake.spark, rendered, lake.path(*_RESULTS_PATH_PARTS))

    for name, result in rendered.items():
        log[name].update(
            success=True,
            row_count=result.row_count,
            result_columns=", ".join(result.columns),
            output_path=export_path(lake, name),
        )
    lake.write_report(
        "exports", run_info | {"finished": True, "results": list(log.values())}
    )
    return create_report_df(lake.spark, log.values(), _RUN_LOG_SCHEMA)


def compute_control_totals(
    lake: Lake, sum_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute control totals from the exported files for downstream reconciliation.

    ``sum_cols`` maps each query to the integer columns to sum. The result has the ``row_count`` and
    the ``control_total`` of those columns, both null for a missing export. The run log is not used.
    """

    def compute_totals(name: str) -> dict:
        entry = {"query_name": name, "output_path": export_path(lake, name)}
        if (df := read_export(lake, name)) is None:
            return entry
        sums = (
            zeroifnull(F.sum(df[column].cast("bigint"))) for column in sum_cols[name]
        )
        row_count, *totals = df.agg(count("*"), *sums).first()
        return entry | {"row_count": row_count, "control_total": sum(totals)}

    return create_report_df(
        lake.spark,
        run_parallel_by_key(lake.spark, sum_cols, compute_totals).values(),
        _CONTROL_TOTALS_SCHEMA,
    )


@contextmanager
def _record_failure(entry: dict) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        entry["error"] = str(error)
