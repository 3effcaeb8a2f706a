"""Check the physical plan properties that queries need to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cardloom.directory import discover_queries
from cardloom.operators.joins import lookup_join


def get_executed_plan(spark, data_dir: str, name: str) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    for conf_key in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.shuffle.partitions",
    ):
        session.conf.set(conf_key, spark.conf.get(conf_key))
    result = discover_queries()[name](session, data_dir)
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def get_card_scan_schemas(plan: str) -> list[str]:
    return re.findall(r"raw_cards.*ReadSchema: (.*)", plan)


@pytest.mark.parametrize("name", ["stage_types", "core_card_faces", "card_face_rollup"])
def test_per_card_transformations_do_not_shuffle(spark, data_dir, name):
    plan = get_executed_plan(spark, data_dir, name)
    assert count_shuffles(plan) == 0
    [read_schema] = get_card_scan_schemas(plan)
    assert "rulings" not in read_schema and "colorIdentity" not in read_schema


def test_complexity_trend_scans_cards_once_with_pruned_schema(spark, data_dir):
    plan = get_executed_plan(spark, data_dir, "design_complexity_trend")
    [read_schema] = get_card_scan_schemas(plan)
    assert "rulings:array<struct<date:string>>" in read_schema
    assert not re.search("keywords|power|manaCost|source_file", read_schema)
    assert "BroadcastHashJoin" in plan and not re.search("Sort|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("core_cards", "manaCost|toughness"),
        ("card_design_features", "edhrecRank|keywords|date:string,text"),
        ("set_outliers", "edhrecRank|keywords|date:string,text"),
        ("creature_design_features", "text|rulings|loyalty"),
    ],
)
def test_unused_fields_are_pruned_from_scans(spark, data_dir, name, unread):
    read_schemas = get_card_scan_schemas(get_executed_plan(spark, data_dir, name))
    assert read_schemas and not any(
        re.search(unread, schema) for schema in read_schemas
    )


def test_sets_too_large_to_broadcast_use_salted_join(harsh_spark, data_dir):
    plan = get_executed_plan(harsh_spark, data_dir, "card_printings")
    assert re.search(r"SortMergeJoin \[set_id#\d+, _salt", plan)
    assert re.search(r"hashpartitioning\(set_id#\d+, _salt", plan)


def test_hot_and_null_keys_are_spread_across_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "100")
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS key"
    facts = session.range(0, 150_000, 1, 4).selectExpr("id", key_expr)
    joined = lookup_join(
        facts, session.range(5000).toDF("key"), ["key"], ["id"], "left"
    )
    partition_sizes = (
        joined.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 150_000 and max_partition_rows < 3 * total_rows / 100


def test_wide_card_rows_are_shuffled_only_once(harsh_spark, data_dir):
    def flatten_plan(plan) -> list:
        children = plan.children()
        return [
            plan,
            *(
                node
                for i in range(children.size())
                for node in flatten_plan(children.apply(i))
            ),
        ]

    cards = discover_queries()["core_cards"](harsh_spark, data_dir)
    plan = cards._jdf.queryExecution().executedPlan().initialPlan()
    shuffle_schemas = [
        node.schema().sql()
        for node in flatten_plan(plan)
        if node.nodeName() == "Exchange"
    ]
    assert (
        sum("rulings" in schema or "legalities" in schema for schema in shuffle_schemas)
        == 1
    )


def test_printings_are_partially_aggregated_before_shuffle(harsh_spark, data_dir):
    plan = get_executed_plan(harsh_spark, data_dir, "set_design_profile")
    assert count_shuffles(plan) == 2
    assert re.search(r"Exchange hashpartitioning\(code.*\n.*partial_count", plan)


def test_top_cards_per_set_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_executed_plan(spark, data_dir, "most_complex_cards_per_set")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 3, Partial", plan)


@pytest.mark.parametrize("name", ["set_outliers", "mechanic_frequency_by_color"])
def test_totals_reuse_exchange_without_cross_join(spark, data_dir, name):
    plan = get_executed_plan(spark, data_dir, name)
    assert re.search(r"ReusedExchange \[(code|mechanic)#", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["catalog_by_day", "read_card_documents"])
def test_json_is_parsed_once(spark, data_dir, name):
    assert get_executed_plan(spark, data_dir, name).count("from_json(") == 1
