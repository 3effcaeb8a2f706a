"""Check that streams match batch results regardless of arrival order, batching and restarts."""

import random
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from cardloom.sources.store import TableStore
from cardloom.sources.tables import stream_table
from cardloom.streaming import queries
from cardloom.streaming.batches import LostCheckpointError
from cardloom.streaming.monitors import start_feed_health
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import append_source_files, card, delete, raw_set
from tests.messy import generate_messy_tables
from tests.plain_archives import load_archives

STREAMING_TABLES = ("card_feed", "set_feed", "source_archives")


def crash_before_commit(store, writes, batch):
    for name, write in writes.items():
        store.prepare(name, write)


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Deliver shuffled rows in three parts, with made-up crashes after and before a commit."""

    def run(query):
        tables = generate_messy_tables()
        original_commit = TableStore.commit
        for name in STREAMING_TABLES:
            random.Random(1).shuffle(tables[name])
        static_tables = {
            name: rows for name, rows in tables.items() if name not in STREAMING_TABLES
        }
        query_args = (
            spark,
            append_source_files(tmp_path / "in", **static_tables),
            str(tmp_path / "out"),
        )

        def append_batch(batch_id: int):
            append_source_files(
                tmp_path / "in",
                **{name: tables[name][batch_id::3] for name in STREAMING_TABLES},
            )

        def simulate_commit_crash(store, writes, batch=None):
            (crash_before_commit if batch == 1 else original_commit)(
                store, writes, batch
            )
            if batch is not None:
                raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "commit", simulate_commit_crash)
            for batch_id in (0, 1):
                append_batch(batch_id)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    query(*query_args)
        append_batch(2)
        result = query(*query_args)
        store = TableStore(spark, query_args[2])
        assert store.last_batch == 2
        return result, store

    return run


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_feed_health,
        queries.stream_mechanic_activity,
        queries.stream_set_profile,
        queries.stream_release_matches,
    ],
)
def test_final_result_matches_sql_definition(run_with_stops, messy_dir, query):
    result, _ = run_with_stops(query)
    assert_same_rows(result, run_sql_definition(query.__name__, messy_dir))


def test_staging_tables_contain_only_latest_versions(
    run_with_stops, messy_dir, tmp_path
):
    result, store = run_with_stops(queries.stream_staging_upserts)
    assert_same_rows(result, run_sql_definition("stream_staging_upserts", messy_dir))
    latest_dir = append_source_files(
        tmp_path / "latest",
        raw_cards=run_sql_definition("latest_card_records", messy_dir),
    )
    for name in ("keywords", "types"):
        assert_same_rows(
            store.read(name), run_sql_definition(f"stage_{name}", latest_dir)
        )
    assert store.read("cards").count() == len(
        run_sql_definition("stage_cards", latest_dir)
    )
    statuses = [
        row["status"] for row in run_sql_definition("parse_card_feed", messy_dir)
    ]
    error_statuses = [
        status for status in statuses if status not in ("upsert", "delete")
    ]
    assert Counter(row.status for row in store.read("quarantine").collect()) == Counter(
        error_statuses
    )


def test_archive_ingest_deduplicates_by_content(run_with_stops, messy_dir):
    result, store = run_with_stops(queries.stream_archive_ingest)
    groups = defaultdict(list)
    for row in load_archives(messy_dir):
        groups[row["dataset"], row["status"]].append(row)
    expected = {}
    for (dataset, status), rows in groups.items():
        entry_counts = {
            row["content"]: len(row["entries"])
            for row in rows
            if row["content"] is not None
        }
        expected[dataset, status] = {
            "dataset": dataset,
            "status": status,
            "deliveries": len(rows),
            "distinct_contents": len(entry_counts),
            "landed_records": sum(entry_counts.values()),
        }
    assert_same_rows(result, expected.values())
    assert (
        store.read("card_entries").count()
        == expected["cards", "extracted"]["landed_records"]
    )
    assert (
        store.read("set_records").count()
        == expected["sets", "extracted"]["landed_records"]
    )
    failed_count = sum(
        len(rows) for (_, status), rows in groups.items() if status != "extracted"
    )
    assert store.read("quarantine").count() == failed_count


def test_set_is_removed_when_its_last_card_is_deleted(spark, tmp_path):
    data_dir = append_source_files(
        tmp_path,
        raw_cards=[
            card("a", printings=["A", "B"]),
            card("b", printings=["B"], manaValue=3.0),
        ],
        raw_sets=[raw_set("A"), raw_set("B")],
        card_feed=[delete(1, "a", 0)],
    )
    [profile] = queries.stream_set_profile(spark, data_dir).collect()
    assert profile[:3] == ("B", 1, 3.0)


def test_running_query_processes_files_as_they_arrive(spark, store, tmp_path):
    feed = stream_table(
        spark, append_source_files(tmp_path, card_feed=[delete(1, "a", 0)]), "card_feed"
    )
    query = start_feed_health(feed, store, every="1 second")
    try:
        query.processAllAvailable()
        append_source_files(tmp_path, card_feed=[delete(1, "a", 0), delete(2, "b", 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    [counts] = store.read("daily_counts").collect()
    assert (counts.records, counts.repeated_rows) == (2, 1)


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    data_dir = append_source_files(tmp_path / "in", card_feed=[delete(1, "a", 0)])
    queries.stream_feed_health(spark, data_dir, str(tmp_path / "out"))
    ignore_checkpoint = shutil.ignore_patterns("_checkpoint")
    shutil.copytree(tmp_path / "out", tmp_path / "bare", ignore=ignore_checkpoint)
    with pytest.raises(LostCheckpointError):
        queries.stream_feed_health(spark, data_dir, str(tmp_path / "bare"))
