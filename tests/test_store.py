"""Test the table store, scratch space and CSV sink."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from cardloom.sources import files
from cardloom.sources import store as store_module
from cardloom.sources.scratch import CHECKPOINT_SETTING, ScratchSpace, shared_folder
from cardloom.sources.sinks import read_csv, write_csv
from cardloom.sources.store import (
    Append,
    MissingTablesError,
    Replace,
    TableStore,
    Upsert,
)
from tests.made_up import make_df


def rows(store: TableStore, *pairs):
    return make_df(store.spark, pairs, "key int, value string")


def upsert(store: TableStore, keys: list[int], *pairs) -> Upsert:
    return Upsert(rows(store, *pairs), make_df(store.spark, zip(keys), "key int"))


def read_committed_rows(store: TableStore, name: str = "t") -> list[tuple]:
    """Reopen the store and return the table's sorted rows, asserting that a SQL read matches."""
    reopened = TableStore(store.spark, store.root)
    actual = sorted(map(tuple, reopened.read(name).collect()))
    assert actual == sorted(
        map(tuple, store.spark.sql(reopened.select_sql(name)).collect())
    )
    return actual


@pytest.mark.parametrize("rewrite_cost", [0, 10**6])
def test_upsert_replaces_all_rows_for_its_keys(store, monkeypatch, rewrite_cost):
    monkeypatch.setattr(store_module, "REWRITE_COST", rewrite_cost)
    store.commit({"t": Replace(rows(store, (1, "a"), (1, "b"), (2, "c"), (3, "d")))})
    store.commit({"t": upsert(store, [1, 2, 4], (1, "e"), (4, "f"), (4, "g"))})
    assert read_committed_rows(store) == [(1, "e"), (3, "d"), (4, "f"), (4, "g")]
    store.commit({"t": upsert(store, [2, 4], (2, "h"))})
    assert read_committed_rows(store) == [(1, "e"), (2, "h"), (3, "d")]


def test_lookup_prunes_buckets_by_key(store, monkeypatch):
    monkeypatch.setattr(store_module, "ROWS_PER_BUCKET", 50)
    store.commit({"t": Replace(rows(store, *enumerate(["old"] * 1000)), key=["key"])})
    store.commit({"t": upsert(store, [3, 8], (3, "new"))})
    bucket_files = list(
        Path(store.folder("t").removeprefix("file:")).glob("_bucket=*/*.parquet")
    )
    assert len(bucket_files) == 20
    for path in bucket_files:
        if not {3, 8, 500} & set(pq.read_table(path)["key"].to_pylist()):
            path.write_text("damaged for the test, so that reading it would fail")
    actual = store.lookup("t", make_df(store.spark, [(3,), (8,), (500,)], "key int"))
    assert sorted(actual.collect()) == [(3, "new"), (500, "old")]


def test_compaction_is_deferred_until_small_batches_accumulate(store):
    expected = dict.fromkeys(range(5000), "old")
    change_counts = []
    store.commit({"t": Replace(rows(store, *expected.items()), key=["key"])})
    for key in range(6):
        committed = store.commit({"t": upsert(store, [key, key + 1], (key, "new"))})
        change_counts.append(committed["t"].changes)
        expected[key] = "new"
        del expected[key + 1]
    assert change_counts == [1, 2, 3, 0, 1, 2] and committed["t"].generation == 1
    assert read_committed_rows(store) == sorted(expected.items())


def test_large_changes_compact_immediately_and_reuse_directories(store, tmp_path):
    for i in range(6):
        row = (i % 2, str(i))
        store.commit(
            {"t": upsert(store, [row[0]], row), "log": Append(rows(store, row))}
        )
    assert read_committed_rows(store) == [(0, "4"), (1, "5")]
    assert len(
        read_committed_rows(store, "log")
    ) == 6 and "/_changes/" not in store.select_sql("t")
    assert sorted(path.name for path in (tmp_path / "store" / "t").iterdir()) == [
        "a",
        "b",
    ]


def test_failed_commit_leaves_tables_unchanged(store):
    store.commit({"t": Replace(rows(store, (1, "a")))})
    failing_df = store.spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("x")
    )
    for write in (Replace(rows(store, (2, "b"))), upsert(store, [1], (1, "c"))):
        with pytest.raises(Exception, match="made-up failure"):
            store.commit({"t": write, "other": Replace(failing_df)})
        assert read_committed_rows(store) == [(1, "a")]
    store.commit({"t": upsert(store, [3], (3, "d"))})
    assert read_committed_rows(store) == [(1, "a"), (3, "d")]
    with pytest.raises(MissingTablesError, match="other, third"):
        store.require(["t", "other", "third"])


def test_truncated_manifest_falls_back_to_previous_commit(store):
    store.commit({"t": Replace(rows(store, (1, "a")))})
    store.commit({"t": Replace(rows(store, (2, "b")))})
    files.write_text(store.spark, f"{store.root}/manifest-0.json", '{"commits": 2, "la')
    assert read_committed_rows(store) == [(1, "a")]


def test_commit_rejects_mismatched_columns(store):
    store.commit({"t": Replace(rows(store, (1, "a")))})
    with pytest.raises(ValueError, match="has the columns"):
        store.commit({"t": Append(rows(store).drop("value"))})


def test_scratch_space_uses_configured_directory_and_removes_only_its_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "other").touch()
    with ScratchSpace(session) as scratch:
        assert all(
            str(tmp_path) in path
            for path in scratch.save(session.range(3)).inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    path = tmp_path / "out"
    for count in (3, 2):
        assert write_csv(spark.range(count), str(path)) == count
    assert read_csv(spark, str(path), ["id"]).count() == 2
    (path / "notes.txt").write_text("mine")
    for existing_path in (path, path / "notes.txt", tmp_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(existing_path))
    assert (path / "notes.txt").read_text() == "mine"


def test_csv_round_trips_special_characters(spark, tmp_path):
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é😀",
        "\x00",
        "null",
        "\\N",
    ]
    texts = [prefix + suffix for prefix in tokens for suffix in ["", *tokens]]
    pairs = list(zip(texts, texts))
    path = str(tmp_path / "t")
    write_csv(make_df(spark, pairs, "a string, b string").coalesce(1), path)
    assert read_csv(spark, path, ["a", "b"]).collect() == pairs


def test_base_and_change_files_use_zstd_compression(store, tmp_path):
    store.commit({"table": Replace(rows(store, (1, "a"), (2, "b")))})
    store.commit({"table": upsert(store, [1], (1, "c"))})
    file_metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}


def test_deferred_bucketing_is_applied_on_second_upsert(store, monkeypatch):
    monkeypatch.setattr(store_module, "ROWS_PER_BUCKET", 500)
    monkeypatch.setattr(store_module, "REWRITE_COST", 10**6)
    expected = dict.fromkeys(range(1000), "old")
    committed = store.commit(
        {"t": Replace(rows(store, *expected.items()), ["key"], True)}
    )
    layouts = [(committed["t"].generation, committed["t"].buckets > 1)]
    for key in range(3):
        expected[key] = "new"
        committed = store.commit({"t": upsert(store, [key], (key, "new"))})
        layouts.append((committed["t"].generation, committed["t"].buckets > 1))
        actual = store.lookup("t", make_df(store.spark, [(key,), (900,)], "key int"))
        assert sorted(actual.collect()) == [(key, "new"), (900, "old")]
    assert layouts == [(0, False), (0, False), (1, True), (1, True)]
    assert read_committed_rows(store) == list(expected.items())
