"""Tests for merging the change feeds. The malformed records are synthetic."""

import json

from cardloom.changes import card_feed, set_feed
from cardloom.changes.history import legality_history
from cardloom.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql_definition, index_by_key, records
from tests.made_up import card, delete, face, table, upsert


def test_faces_json_must_be_a_single_strict_array_of_objects(spark, tmp_path):
    valid = ["[]", " [null, {}] ", json.dumps([face(extra={"a": [1]})])]
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[1]",
        "[[]]",
        "[]]",
        "[],[]",
        "[] x",
        "[{},]",
        "[{'a':1}]",
    ]
    invalid += [
        '[{"a":NaN}]',
        '[{"manaValue":Infinity}]',
        '[{"a":"\n"}]',
        '[{"a":01}]',
        "[/**/]",
    ]
    invalid += [
        f'[{{}}],[{{"name":"{sentinel}"}}]] junk'
        for sentinel in ("end of faces_json", "0" * 64)
    ]
    rows = [
        upsert(feed_id, "Owl", 0, text) for feed_id, text in enumerate(valid + invalid)
    ]
    feed = table(spark, "card_feed", rows * 2)
    statuses = index_by_key(
        card_feed.validate_card_feed(feed, str(tmp_path)), "feed_id", "status"
    )
    assert statuses == dict(
        enumerate(["upsert"] * len(valid) + ["bad_json"] * len(invalid))
    )
    quarantined = [row | {"status": "bad_json"} for row in rows[len(valid) :]]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), quarantined)


def test_stale_changes_do_not_overwrite_or_undelete_cards(spark, store):
    def merge(*rows: dict) -> dict:
        card_feed.merge_card_changes(store, table(spark, "card_feed", rows))
        merged = records(card_feed.merged_cards(store))
        return {row["card_key"]: (row["origin"], row["feed_id"]) for row in merged}

    card_feed.init_card_catalog(store, table(spark, "raw_cards", map(card, "abc")))
    newer = [
        upsert(1, "a", 5, [{}]),
        delete(2, "b", 5),
        delete(3, "x", 5),
        upsert(4, "n", 5, []),
    ]
    expected = {"a": ("updated", 1), "c": ("untouched", None), "n": ("inserted", 4)}
    assert merge(*newer) == merge(*newer) == expected
    assert (
        merge(upsert(0, "a", 5, []), upsert(8, "b", 4, []), upsert(9, "x", 4, []))
        == expected
    )
    upserted = {"b": ("updated", 5), "n": ("inserted", 6)}
    assert merge(upsert(5, "b", 5, []), upsert(6, "n", 6, [])) == expected | upserted


def test_set_merge_is_incremental_and_idempotent(spark, store, messy_dir):
    feed = read_table(spark, messy_dir, "set_feed")
    set_feed.init_set_table(store, read_table(spark, messy_dir, "raw_sets"))
    for predicate in ("feed_id % 2 = 1", "feed_id % 2 = 0", "true"):
        set_feed.merge_set_changes(store, feed.where(predicate))
    assert_same_rows(
        set_feed.merged_sets(store), run_sql_definition("merge_set_feed", messy_dir)
    )
    assert_same_rows(store.read("quarantine"), feed.where("code IS NULL").distinct())


def test_legality_interval_ends_at_next_status_change(spark):
    banned = [face(legalities={"modern": "Banned"})]
    feed = [
        upsert(1, "Owl", 0, [face()]),
        upsert(2, "Owl", 1, banned),
        upsert(3, "Owl", 1, [face()]),
        delete(4, "Owl", 2),
        upsert(5, "Owl", 3, [face()]),
        upsert(6, "Owl", 4, banned),
    ]
    history = records(
        legality_history(table(spark, "card_feed", feed)).orderBy("valid_from")
    )
    intervals = [
        (
            row["status"],
            row["valid_from"].hour,
            row["valid_to"] and row["valid_to"].hour,
        )
        for row in history
    ]
    assert intervals == [("Legal", 0, 2), ("Legal", 3, 4), ("Banned", 4, None)]
