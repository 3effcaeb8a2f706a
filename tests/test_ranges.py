"""Test sorting and aggregation partitioned by ID range, using synthetic data."""

import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, md5

from cardloom.model.specs import STAGING, WAREHOUSE, key_order
from cardloom.operators import ranges
from cardloom.operators.ranges import IdRanges, ChildRollup
from cardloom.plans.from_tables import build_warehouse_lake
from cardloom.plans.profile import profile
from cardloom.plans.queries import refresh_warehouse
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import make_df
from tests.test_layers import assert_warehouse_matches_definitions, read_for_comparison

IDS = [None, "", "a", "b", "b-2", "k", "zz", "é", "\uffff", "\U0001f600"]
RANGES = IdRanges(("b", "c", "d", "\uffff"))


def nulls_first(values) -> list:
    return [(value is not None, value) for value in values]


@pytest.mark.parametrize("distinct", [False, True])
def test_range_sort_returns_all_rows_in_order(harsh_spark, distinct):
    rng = random.Random(1)
    pairs = [(rng.choice(IDS), rng.choice([None, 1, 2, 3])) for _ in range(300)]
    df = make_df(harsh_spark, pairs, "id string, value int").repartition(4)
    actual = list(map(tuple, RANGES.sort(df, ["id", "value"], distinct).collect()))
    assert actual == sorted(set(pairs) if distinct else pairs, key=nulls_first)


def test_child_rollup_by_range_matches_group_by(harsh_spark):
    rng = random.Random(2)
    parents = [(parent_id, [parent_id, None]) for parent_id in [*IDS, "b", "childless"]]
    values = [None, 1, 2, 3]
    children_df = make_df(
        harsh_spark,
        [(rng.choice([*IDS, "orphan"]), rng.choice(values), -i) for i in range(40)],
        "id string, value int, place int",
    ).selectExpr(
        "id", "value", "value > 2 AS high", "value AS kinds", "place", "-place AS last"
    )
    aggregates = {
        "value": "sum",
        "high": "any",
        "kinds": "count_distinct",
        "last": "first",
    }
    rollup = ChildRollup(children_df.repartition(3), aggregates, order=["place"])
    parents_df = make_df(harsh_spark, parents, "id string, nested array<string>")
    aggregates_by_id = {row.id: row[1:] for row in rollup.grouped(["id"]).collect()}
    expected = [
        (*parent, *aggregates_by_id.get(parent[0], [None] * 4)) for parent in parents
    ]
    actual = list(map(tuple, RANGES.join(parents_df, [rollup], ["id"]).collect()))
    assert actual == sorted(expected, key=lambda row: nulls_first(row[:1]))


def test_ranges_are_balanced_and_skipped_for_skewed_or_small_input(spark, monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_IDS", 500)
    df = spark.range(10_000)
    bounds = IdRanges.of(df.select(md5(col("id").cast("string")))).bounds
    ids = df.select(md5(col("id").cast("string"))).collect()
    assert (
        max(Counter(sum(key >= bound for bound in bounds) for (key,) in ids).values())
        < 750
    )
    assert IdRanges.of(df.selectExpr("if(id % 3 = 0, '', string(id))")) is None
    assert IdRanges.of(df.limit(500).selectExpr("string(id)")) is None


def test_arrow_udfs_unpickle_without_cardloom_installed(spark, monkeypatch):
    df = make_df(spark, [("a", 1)], "id string, value int")
    udfs = []
    original_map_in_arrow = type(df).mapInArrow

    def capture_udf(self, func, schema):
        udfs.append(func)
        return original_map_in_arrow(self, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", capture_udf)
    RANGES.sort(df, ["id"])
    RANGES.join(df.select("id"), [ChildRollup(df, {"value": "sum"})], ["id"])
    unpickle_script = "import pickle, sys; sys.modules['cardloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(udfs),
        check=True,
    )


@pytest.fixture(scope="module")
def built_by_ranges(harsh_spark, messy_dir, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            IdRanges, "of", lambda _: IdRanges(("b", "card-2", "card-5", "m"))
        )
        return build_warehouse_lake(
            harsh_spark, messy_dir, str(tmp_path_factory.mktemp("ranges"))
        )


def test_range_partitioned_build_writes_expected_tables_in_key_order(
    built_by_ranges, messy_dir
):
    lake = built_by_ranges
    assert_warehouse_matches_definitions(lake, messy_dir)
    for name in STAGING:
        assert_same_rows(
            read_for_comparison(lake, "staging", name),
            run_sql_definition(f"stage_{name}", messy_dir),
        )
    for layer, specs in (("staging", STAGING), ("warehouse", WAREHOUSE)):
        for name, spec in specs.items():
            table_dir = Path(lake.tables(layer).folder(name).removeprefix("file:"))
            table = pq.read_table(
                sorted(table_dir.glob("*.parquet")), columns=list(key_order(spec))
            )
            keys = [tuple(row.values()) for row in table.to_pylist()]
            assert keys == sorted(keys)


def test_range_partitioned_build_can_be_refreshed(
    harsh_spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(IdRanges, "of", lambda _: RANGES)
    refreshed = refresh_warehouse(harsh_spark, messy_dir, str(tmp_path))
    assert_same_rows(refreshed, run_sql_definition("refresh_warehouse", messy_dir))


def test_range_partitioned_build_profile_matches_sql_definition(
    built_by_ranges, messy_dir
):
    assert_same_rows(
        profile(built_by_ranges), run_sql_definition("profile_warehouse", messy_dir)
    )
