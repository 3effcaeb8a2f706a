"""Test that exports use stable paths across runs and never expose stale results."""

import csv
import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from cardloom.model.catalog import PublishedCatalog
from cardloom.plans import export
from cardloom.plans.export import (
    compute_control_totals,
    export_path,
    export_queries,
    read_export,
)
from cardloom.sources.csv_bundle import (
    read_result,
    render_csv,
    result_folder,
    write_bundle,
)
from cardloom.sources.scratch import ScratchSpace
from tests.comparing import index_by_key
from tests.made_up import make_df


def read_files(directory: str) -> dict[str, str]:
    paths = (path for path in Path(directory).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_text() for path in paths}


def test_reruns_overwrite_results_and_remove_output_of_failed_or_dropped_queries(lake):
    def run_export(**queries: str) -> dict[str, str]:
        export_queries(lake, queries)
        files = read_files(lake.path("exports"))
        assert f'"total_queries": {len(queries)}' in files.pop("report.json")
        return files

    def expected(**values: int) -> dict[str, str]:
        return {
            f"results/query={name}/part-00000.csv": f"x\n{x}\n"
            for name, x in values.items()
        }

    assert run_export(a="SELECT 1 x", b="SELECT 1 x", c="SELECT 1 x") == expected(
        a=1, b=1, c=1
    )
    assert run_export(
        a="SELECT 2 x", b="SELECT int(uuid()) x", c="SELECT 2 x"
    ) == expected(a=2, c=2)
    assert run_export(a="SELECT 3 x", b="SELECT 3 x") == expected(a=3, b=3)
    assert run_export(a="SELECT broken") == {}


def test_readers_work_without_log_and_distinguish_empty_from_missing_results(lake):
    log = export_queries(
        lake,
        {
            "a few": "SELECT id, nullif(id, 2) * 10 AS tens FROM range(4)",
            "empty": "SELECT id, 1 AS `a,b` FROM range(0)",
            "nulls": "SELECT string(NULL) AS nothing FROM range(2)",
        },
    )
    paths = index_by_key(log, "query_name", "output_path")
    assert paths == {name: export_path(lake, name) for name in paths}
    assert read_export(lake, "empty").columns == ["id", "a,b"]
    sum_columns = {
        "a few": ["id", "tens"],
        "empty": ["id"],
        "nulls": [],
        "absent": ["id"],
    }
    totals = compute_control_totals(lake, sum_columns).drop("output_path").collect()
    assert totals == [
        ("a few", 4, 46),
        ("empty", 0, 0),
        ("nulls", 2, 0),
        ("absent", None, None),
    ]


def test_failure_during_compute_preserves_previous_export(lake):
    def failing_query(_) -> None:
        raise RuntimeError("made-up stop")

    export_queries(lake, {"a": "SELECT 1 x"})
    before = read_files(lake.path("exports"))
    with pytest.raises(RuntimeError, match="made-up stop"):
        export_queries(lake, {"a": "SELECT 2 x", "b": failing_query})
    assert read_files(lake.path("exports")) == before

    Path(export_path(lake, "a"), "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_queries(lake, {"a": "SELECT 2 x"})
    assert read_files(lake.path("exports")) == before | {
        "results/query=a/notes.txt": "mine"
    }


def test_failure_during_write_hides_results_until_next_run(lake, monkeypatch):
    def fail_before_success_marker(spark, results, root) -> None:
        write_bundle(spark, results, root)
        Path(root, "_SUCCESS").unlink()
        raise RuntimeError("made-up stop")

    def read_status() -> tuple:
        report = json.loads(Path(lake.path("exports", "report.json")).read_text())
        return report["finished"], [entry["success"] for entry in report["results"]]

    export_queries(lake, {"a": "SELECT 1 x"})
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(export, "write_bundle", fail_before_success_marker)
        export_queries(lake, {"a": "SELECT 2 x"})
    assert read_status() == (False, [False]) and read_export(lake, "a") is None
    export_queries(lake, {"a": "SELECT 3 x"})
    assert read_status() == (True, [True]) and read_export(lake, "a").collect() == [
        ("3",)
    ]


def test_directory_with_unmanaged_files_is_rejected_before_any_query_runs(lake):
    Path(lake.path("exports", "results", "mine")).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        export_queries(lake, {"a": lambda _: pytest.fail("the query was run")})


@pytest.mark.parametrize("name", ["..", "", "a/../..", "report.json"])
def test_rejects_query_names_that_are_unsafe_as_paths(lake, name):
    with pytest.raises(ValueError, match="folder name"):
        export_queries(lake, {name: "SELECT 1"})


def test_large_results_are_split_into_ordered_files_with_headers(harsh_spark, tmp_path):
    parts = ['"', '""', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#", "é😀", "null"]
    texts = sorted(first + second for first in parts for second in ["", *parts])
    results = {
        "down": harsh_spark.range(1000)
        .orderBy("id", ascending=False)
        .selectExpr("id n", "id n"),
        "texts": make_df(harsh_spark, zip(texts, texts), "a string, b string").orderBy(
            "a"
        ),
    }
    with ScratchSpace(harsh_spark) as scratch:
        rendered = {name: render_csv(df, scratch) for name, df in results.items()}
        write_bundle(harsh_spark, rendered, str(tmp_path), rows_per_file=70)

    numbers = []
    for _, text in sorted(read_files(result_folder(str(tmp_path), "down")).items()):
        header, *rows = csv.reader(text.splitlines())
        assert header == ["n", "n"] and len(rows) <= 70
        numbers += [int(row[0]) for row in rows]
    assert numbers == list(reversed(range(1000)))
    round_trip_rows = read_result(harsh_spark, str(tmp_path), "texts").collect()
    assert sorted(round_trip_rows) == list(zip(texts, texts))


def test_set_profiles_are_computed_once_per_export_run(spark, lake, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)

    @arrow_udf("bigint")
    def count_rows(ids: pa.Array) -> pa.Array:
        row_counter.add(len(ids))
        return ids

    queries = dict.fromkeys("ab", lambda catalog: catalog.set_profiles)
    for num_sets, expected_total in ((3, 3), (4, 7)):
        profiles_df = spark.range(num_sets).select(count_rows("id").alias("set_id"))
        monkeypatch.setattr(PublishedCatalog, "set_profiles", profiles_df)
        log = export_queries(lake, queries)
        assert index_by_key(log, "query_name", "row_count") == {
            "a": num_sets,
            "b": num_sets,
        }
        assert row_counter.value == expected_total
