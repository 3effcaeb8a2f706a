"""Test batch job outputs, input validation and failure recovery."""

import csv
import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf, col, lit, raise_error

from cardloom import cli
from cardloom.analyses import creatures, mechanics, reprints, set_contents, trends
from cardloom.functions.nested import sorted_entries
from cardloom.model.catalog import PublishedCatalog, SourceCatalog
from cardloom.model.specs import STAGING, WAREHOUSE, key_order
from cardloom.plans import publish as publishing
from cardloom.plans import rebuild, warehouse
from cardloom.plans.export import STANDARD_ANALYSES, export_path, export_queries
from cardloom.plans.lake import Lake
from cardloom.plans.publish import publish
from cardloom.plans.refresh import refresh
from cardloom.plans.scope_filter import filter_scope, read_filtered
from cardloom.plans.staging import build_staging
from cardloom.plans.warehouse import SchemaGateError, build_warehouse
from cardloom.sources.files import read_sql_folder
from cardloom.sources.store import MissingTablesError, Replace
from cardloom.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql_definition, index_by_key
from tests.made_up import append_source_files

DEFINITIONS = {
    "cards": "core_cards",
    "card_faces": "core_card_faces",
    "keywords": "stage_keywords",
    "types": "stage_types",
    "sets": "core_sets",
}


@pytest.fixture(scope="module")
def built(spark, messy_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    catalog = source(spark, messy_dir)
    filter_scope(lake, catalog.raw_cards, catalog.raw_sets)
    rebuild.resume(lake, "staging")
    return lake


@pytest.fixture
def staged(lake, built):
    """Return a lake containing only the staging layer."""
    tables = built.tables("staging")
    lake.tables("staging").commit(
        {name: Replace(tables.read(name)) for name in STAGING}
    )
    return lake


def source(spark, data_dir: str) -> SourceCatalog:
    return SourceCatalog.read(spark, data_dir)


def report(lake: Lake, layer: str) -> dict:
    return json.loads(Path(lake.path(layer, "report.json")).read_text())


def read_csv_rows(directory: str) -> list[dict]:
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_for_comparison(lake: Lake, layer: str, name: str):
    df = lake.tables(layer).read(name)
    if name == "cards":
        return df.withColumn("legalities", sorted_entries(col("legalities")))
    return df


def assert_warehouse_matches_definitions(lake: Lake, data_dir: str):
    for name, definition in DEFINITIONS.items():
        assert_same_rows(
            read_for_comparison(lake, "warehouse", name),
            run_sql_definition(definition, data_dir),
        )


def test_filtered_layer_preserves_card_records(spark, built, messy_dir):
    assert_same_rows(read_filtered(built)["cards"], source(spark, messy_dir).kept_cards)
    filter_report = report(built, "filtered")
    assert filter_report["set_counts"]["kept"] == read_filtered(built)["sets"].count()
    assert [values == sorted(values) for values in filter_report["rules"].values()] == [
        True
    ] * 5


def test_filtered_cards_are_written_as_gzipped_json_lines(built):
    paths = list(Path(built.path("filtered", "cards")).glob("part-*"))
    lines = [
        line
        for path in paths
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    keys = {json.loads(line.decode("utf-8"))["card_key"] for line in lines}
    assert (
        len(keys) == len(lines) == report(built, "filtered")["card_counts"]["kept"] > 0
    )


def test_staging_is_written_despite_validation_errors(built, messy_dir):
    summary = report(built, "staging")
    assert not summary["validation_passed"]
    assert (
        summary["total_errors"]
        == sum(finding["found"] for finding in summary["findings"])
        > 0
    )
    for name in STAGING:
        expected = run_sql_definition(f"stage_{name}", messy_dir)
        assert_same_rows(read_for_comparison(built, "staging", name), expected)
        assert summary["row_counts"][name] == len(expected)


def test_warehouse_is_derived_from_staging(built, messy_dir):
    assert_warehouse_matches_definitions(built, messy_dir)
    assert report(built, "warehouse")["row_counts"].keys() == WAREHOUSE.keys()


@pytest.mark.parametrize(
    ("layer", "specs"), [("staging", STAGING), ("warehouse", WAREHOUSE)]
)
def test_tables_and_previews_are_sorted_by_key(built, layer, specs):
    for name, spec in specs.items():
        sort_cols = list(key_order(spec))
        table_dir = Path(built.tables(layer).folder(name).removeprefix("file:"))
        paths = sorted(table_dir.glob("*.parquet"))
        keys = [
            tuple(row.values())
            for row in pq.read_table(paths, columns=sort_cols).to_pylist()
        ]
        assert keys == sorted(keys)
        preview = read_csv_rows(built.path("previews", layer, name))
        assert list(preview[0]) == list(spec.columns)
        preview_keys = [tuple(row[column] for column in sort_cols) for row in preview]
        assert preview_keys == [tuple(map(str, key)) for key in keys[:100]]


def test_stage_reports_all_missing_inputs(lake, built):
    with pytest.raises(MissingTablesError, match="cards, sets"):
        build_staging(lake)
    lake.tables("staging").commit(
        {"sets": Replace(built.tables("staging").read("sets"))}
    )
    with pytest.raises(MissingTablesError):
        build_warehouse(lake)
    missing = report(lake, "warehouse")["missing_staging_tables"]
    assert missing == ["cards", "faces", "keywords", "types"]


def inject_invalid_face_count(monkeypatch, column):
    """Patch the warehouse stage to replace ``face_count`` with ``column`` for fault injection."""
    original = warehouse.tables_from_staging

    def patched_tables_from_staging(staging):
        tables = original(staging)
        return tables | {"cards": tables["cards"].withColumn("face_count", column)}

    monkeypatch.setattr(warehouse, "tables_from_staging", patched_tables_from_staging)


def test_sorted_write_does_not_recompute_cards_join(spark, staged, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)

    @arrow_udf("bigint")
    def count_rows(face_counts: pa.Array) -> pa.Array:
        row_counter.add(len(face_counts))
        return face_counts

    inject_invalid_face_count(monkeypatch, count_rows("face_count"))
    build_warehouse(staged)
    assert row_counter.value == report(staged, "warehouse")["row_counts"]["cards"] > 0


def test_joined_cards_are_already_sorted(harsh_spark, built):
    staging = Lake(harsh_spark, built.root).tables("staging")
    df = warehouse.tables_from_staging({name: staging.read(name) for name in STAGING})[
        "cards"
    ]
    keys = [(row.id, row.card_key) for row in df.collect()]
    assert keys == sorted(keys) and len(keys) == staging.read("cards").count()


def test_schema_validation_failure_writes_report_but_no_tables(staged, monkeypatch):
    inject_invalid_face_count(monkeypatch, lit("one"))
    monkeypatch.setitem(
        rebuild.STAGES, "publish", lambda _: pytest.fail("a later stage ran")
    )
    with pytest.raises(SchemaGateError):
        rebuild.resume(staged, "warehouse")
    assert report(staged, "warehouse")["findings"][0]["column_name"] == "face_count"
    assert not list(Path(staged.path("warehouse")).rglob("*.parquet"))


def test_interrupted_build_is_not_published_and_can_resume(
    staged, messy_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        inject_invalid_face_count(patch, raise_error("made-up crash").cast("bigint"))
        rebuild.resume(staged, "warehouse")
    assert list(Path(staged.path("warehouse", "types")).rglob("*.parquet"))
    with pytest.raises(MissingTablesError, match="cards"):
        publish(staged)
    rebuild.resume(staged, "warehouse")
    assert_warehouse_matches_definitions(staged, messy_dir)


def test_published_views_update_after_each_build_and_survive_crashes(
    spark, staged, built, monkeypatch
):
    def build(num_cards: int) -> None:
        subset_df = (
            built.tables("staging").read("cards").orderBy("card_key").limit(num_cards)
        )
        staged.tables("staging").commit({"cards": Replace(subset_df)})
        build_warehouse(staged)

    def count_view_rows() -> int:
        return spark.table("analytics.v_card_design_features").count()

    build(1)
    publish(staged)
    for num_cards in (2, 3):
        build(num_cards)
        assert count_view_rows() == num_cards
    with monkeypatch.context() as patch:
        # Simulate a crash after the commit but before the views are repointed.
        patch.setattr(publishing, "_move_views", lambda *_: None)
        build(4)
    assert count_view_rows() == 3
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        inject_invalid_face_count(patch, raise_error("made-up crash").cast("bigint"))
        build(5)
    assert count_view_rows() == 4

    publish(built)
    publishing.commit_warehouse(staged, {})
    assert count_view_rows() == built.tables("warehouse").read("cards").count()


def test_published_views_match_sql_definitions(spark, built, messy_dir):
    assert publish(built) == publish(built)
    for view in publish(built)[len(WAREHOUSE) :]:
        assert_same_rows(
            spark.table(view),
            run_sql_definition(view.removeprefix("analytics.v_"), messy_dir),
        )
    assert (
        spark.newSession().sql("SELECT analytics_release_period(1999)").first()[0]
        == "1996-2000"
    )


@pytest.mark.parametrize(
    "analysis",
    [
        trends.format_legality_by_era,
        mechanics.frequent_trait_sets,
        mechanics.mechanic_lifecycle,
        reprints.functional_reprints,
        reprints.new_card_set_profile,
        set_contents.set_signature_mechanics,
        creatures.outclassed_creatures,
    ],
)
def test_analyses_run_on_published_catalog(spark, built, messy_dir, analysis):
    publish(built)
    assert_same_rows(
        analysis(PublishedCatalog(spark)),
        run_sql_definition(analysis.__name__, messy_dir),
    )


def test_published_catalog_skips_unused_joins(spark, built):
    publish(built)
    trend_df = trends.design_complexity_trend(PublishedCatalog(spark))
    assert "Join" not in trend_df._jdf.queryExecution().optimizedPlan().toString()


def test_exports_are_ordered_and_failures_are_logged(spark, built, messy_dir, tmp_path):
    (tmp_path / "00_unbound.sql").write_text("SELECT nothing FROM core.cards")
    (tmp_path / "08_own.sql").write_text(
        "SELECT id, printings FROM core.cards LIMIT 3;"
    )
    (tmp_path / "09_crash.sql").write_text("SELECT int(name) FROM core.sets")
    publish(built)
    queries = STANDARD_ANALYSES | read_sql_folder(spark, str(tmp_path))
    log = index_by_key(export_queries(built, queries), "query_name")

    assert (
        list(log) == sorted(queries) and report(built, "exports")["total_queries"] == 10
    )
    for name in ("00_unbound", "09_crash"):
        assert (
            log[name]["error"]
            and not log[name]["success"]
            and log[name]["output_path"] is None
        )
        assert not Path(export_path(built, name)).exists()
    assert (log["08_own"]["row_count"], log["08_own"]["result_columns"]) == (
        3,
        "id, printings",
    )

    category_order = {"Permanent": 0, "Non-Permanent": 1, None: 2}
    sort_keys = {
        "01": lambda row: row["release_period"],
        "02": lambda row: (
            category_order[row["card_type_category"]],
            row["release_period"],
        ),
        "03": lambda row: row["release_period"],
        "04": lambda row: (-row["mono_colored_cards_with_mechanic"], row["mechanic"]),
        "05": lambda r: (
            -r["concentration_gap"],
            -r["total_cards_with_mechanic"],
            r["mechanic"],
        ),
        "06": lambda row: (row["release_year"] or 9999, row["set_name"]),
        "07": lambda row: (-row["set_design_deviation_score"], row["set_name"]),
    }
    for name in STANDARD_ANALYSES:
        expected = {
            tuple("" if value is None else str(value) for value in row.values()): row
            for row in run_sql_definition(name[3:], messy_dir)
        }
        written = [
            expected[tuple(row.values())]
            for row in read_csv_rows(log[name]["output_path"])
        ]
        assert len(written) == len(expected) == log[name]["row_count"]
        assert written == sorted(written, key=sort_keys[name[:2]])
        assert len(list(Path(log[name]["output_path"]).glob("*.csv"))) == 1


def test_profile_runs_standalone_without_modifying_warehouse(
    spark, built, messy_dir, capsys
):
    def get_warehouse_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(built.path("warehouse")).rglob("*")
        }

    before = get_warehouse_mtimes()
    path = built.path("profiles", "warehouse")
    spark.range(3).write.parquet(path)
    cli.main(["profile", "--lake", built.root])
    assert (
        "first_printing_date" in capsys.readouterr().out
        and get_warehouse_mtimes() == before
    )
    assert spark.read.parquet(path).count() == 81
    assert_same_rows(
        spark.read.parquet(path), run_sql_definition("profile_warehouse", messy_dir)
    )


def test_out_of_order_refresh_matches_full_build(
    spark, lake, staged, messy_dir, tmp_path
):
    rebuild.resume(staged, "warehouse")
    feeds = [read_table(spark, messy_dir, name) for name in ("card_feed", "set_feed")]
    for predicate in ("feed_id % 2 = 0", "feed_id % 2 = 1"):
        refresh(lake, *(feed.where(predicate) for feed in feeds))
    before = [lake.tables("warehouse").select_sql(name) for name in WAREHOUSE]
    refresh(lake, *feeds)
    assert before == [lake.tables("warehouse").select_sql(name) for name in WAREHOUSE]

    cards = run_sql_definition("merged_cards", messy_dir)
    sets = run_sql_definition("merged_sets", messy_dir)
    merged_dir = append_source_files(
        tmp_path / "merged", raw_cards=cards, raw_sets=sets
    )
    for name in ("cards", "card_faces", "keywords", "types"):
        expected = run_sql_definition(DEFINITIONS[name], merged_dir)
        assert_same_rows(read_for_comparison(lake, "warehouse", name), expected)
    expected_sets = [
        {name: row[name] for name in WAREHOUSE["sets"].columns}
        for row in run_sql_definition("merge_set_feed", messy_dir)
        if row["verdict"] == "kept"
    ]
    assert_same_rows(spark.table("core.sets"), expected_sets)
    cards_view = spark.table("analytics.v_card_design_features")
    assert_same_rows(cards_view, run_sql_definition("card_design_features", merged_dir))


def test_stages_run_standalone_and_rebuild_is_idempotent(
    spark, lake, messy_dir, capsys
):
    def run_cli(*args: str) -> str:
        cli.main([*args, "--lake", lake.root])
        return capsys.readouterr().out

    with pytest.raises(SystemExit, match="missing"):
        run_cli("filter")
    assert "bad_archive" in run_cli("extract", "--data", messy_dir)
    assert "from_unset" in run_cli("filter")
    assert "validation_passed" in run_cli("staging")
    first_summary = run_cli("warehouse")
    assert "analytics.v_set_design_profile" in run_cli("publish")
    assert run_cli("rebuild", "--data", messy_dir) == first_summary
    assert "2021-Present" in run_cli(
        "sql", "SELECT analytics_release_period(NULL) FROM core.cards"
    )
    cli.main(["query", "scope_sets", "--data", messy_dir])
    assert "manually_excluded" in capsys.readouterr().out


def test_user_defined_functions_and_views_can_be_queried(
    spark, built, tmp_path, capsys
):
    statements = [
        "CREATE OR REPLACE FUNCTION shouted(text STRING) RETURNS STRING RETURN upper(text)",
        "CREATE OR REPLACE VIEW analytics.loud AS SELECT shouted(name) AS name FROM core.sets",
    ]
    for i, statement in enumerate(statements):
        (tmp_path / f"{i}.sql").write_text(statement)
    cli.main(
        [
            "sql",
            "TABLE analytics.loud",
            "--lake",
            built.root,
            "--definitions",
            str(tmp_path),
        ]
    )
    assert "ALPHA" in capsys.readouterr().out
