"""Check that rows unaffected by a change skip shuffles without altering the results."""

from datetime import date

from cardloom.operators.narrowing import split_by_keys
from cardloom.plans.refresh import _first_printing_candidates
from cardloom.sources import store as stores
from cardloom.sources.store import Replace, TableStore, Upsert
from tests.comparing import executed_plans
from tests.made_up import make_df


def test_split_by_keys_preserves_rows_and_has_no_false_negatives(harsh_spark):
    df = harsh_spark.range(2000).selectExpr("id", "string(nullif(id, 0)) AS key")
    for max_blocks, min_pruned in ((100, 1700), (10, 0)):
        splits = split_by_keys(df, df.where("id % 10 = 0"), ["key"], 200, max_blocks)
        candidate_ids, pruned_ids = (
            [row.id for row in split_df.collect()] for split_df in splits
        )
        assert sorted(candidate_ids + pruned_ids) == list(range(2000))
        assert len(pruned_ids) >= min_pruned and all(
            row_id % 10 for row_id in pruned_ids
        )


def test_unchanged_rows_of_large_table_bypass_join(harsh_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_BUCKET", 1000)
    store = TableStore(harsh_spark, str(tmp_path))
    base_df = harsh_spark.range(5000).selectExpr("id", "0 AS version")
    store.commit({"rows": Replace(base_df.union(base_df.where("id < 2")))})
    for version, step in ((1, 50), (2, 100)):
        keys_df = harsh_spark.range(0, 5100, step)
        updates_df = keys_df.where("id <> 200").selectExpr(
            "id", f"{version} AS version"
        )
        store.commit({"rows": Upsert(updates_df, keys_df)})
    current_df = store.read("rows")
    with executed_plans(harsh_spark) as plans:
        actual = sorted(map(tuple, current_df.collect()))
    expected_ids = [*(i for i in range(5001) if i != 200), 5050, 1]
    assert actual == sorted((i, (i % 50 == 0) + (i % 100 == 0)) for i in expected_ids)
    assert any(
        "BroadcastHashJoin" in line and "LeftAnti" in line
        for line in plans[0].splitlines()
    )


def test_candidates_include_only_cards_whose_first_printing_may_change(harsh_spark):
    earlier_date, first_date, later_date = (
        date(year, 1, 1) for year in (1999, 2000, 2001)
    )
    set_changes = [
        ("SAME", first_date, "kept"),
        ("EARLY", earlier_date, "kept"),
        ("LATE", later_date, "kept"),
        ("GONE", first_date, "online_only"),
        ("UNDATED", None, "kept"),
    ]
    cards = [
        ("same date", ["SAME", "LATE"], "SAME", first_date),
        ("reprints only", ["OLD", "LATE", "GONE", "UNDATED", None], "OLD", first_date),
        ("still undated", ["GONE", "UNDATED"], None, None),
        ("no printings", None, None, None),
        ("overtaken", ["OLD", "EARLY"], "OLD", first_date),
        ("tied", ["SAME", "OLD"], "OLD", first_date),
        ("postponed", ["LATE"], "LATE", first_date),
        ("out of scope", ["GONE"], "GONE", first_date),
        ("date lost", ["UNDATED"], "UNDATED", first_date),
        ("date gained", ["LATE"], None, None),
    ]
    printing_ddl = (
        "printings array<string>, first_printing_set string, first_printing_date date"
    )
    candidates_df = _first_printing_candidates(
        make_df(harsh_spark, cards, f"card_key string, {printing_ddl}"),
        make_df(
            harsh_spark, set_changes, "id string, release_date date, verdict string"
        ),
    )
    assert {row.card_key for row in candidates_df.collect()} == {
        card[0] for card in cards[4:]
    }
