"""Incrementally refresh an existing warehouse from the change feeds, writing only changed data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from cardloom.changes.card_feed import (
    filter_in_scope_records,
    latest_card_records,
    parse_card_feed,
)
from cardloom.changes.set_feed import get_latest_set_records
from cardloom.changes.versions import VERSION_COLUMNS, filter_unapplied_records
from cardloom.model.specs import FIRST_PRINTING_COLUMNS, SETS, WAREHOUSE
from cardloom.model.warehouse import build_tables_from_nested, with_first_printing
from cardloom.operators.joins import explode_join
from cardloom.operators.narrowing import prefilter_by_array_ids, bloom_filter_by_keys
from cardloom.operators.rules import KEPT
from cardloom.plans.lake import Lake
from cardloom.plans.publish import commit_warehouse
from cardloom.plans.warehouse import CARD_VERSIONS, SET_VERSIONS, validate_schemas
from cardloom.session import run_parallel
from cardloom.sources.scratch import ScratchSpace
from cardloom.sources.store import Upsert


def refresh(lake: Lake, card_feed: DataFrame, set_feed: DataFrame) -> None:
    """Apply both change feeds to the five warehouse tables in a single commit.

    The result matches a full rebuild from the updated sources. Records that are not newer than
    the last applied version are ignored. Published views are updated as well.
    """
    store = lake.tables("warehouse")
    store.require(WAREHOUSE)
    card_records = latest_card_records(parse_card_feed(card_feed))
    set_records = get_latest_set_records(set_feed)
    with ScratchSpace(lake.spark) as scratch:
        card_changes, set_changes = run_parallel(
            lake.spark,
            lambda: scratch.save(
                filter_unapplied_records(card_records, store, CARD_VERSIONS, "card_key")
            ),
            lambda: scratch.save(
                filter_unapplied_records(set_records, store, SET_VERSIONS, "id")
            ),
        )
        changed_card_keys = card_changes.select("card_key")
        changed_set_ids = set_changes.select("id")
        new_sets = set_changes.where(col("verdict") == KEPT).select(*SETS.columns)
        all_sets = (
            store.read("sets")
            .join(changed_set_ids, "id", "left_anti")
            .unionByName(new_sets)
        )

        upsert_rows = build_tables_from_nested(
            filter_in_scope_records(card_changes), all_sets
        ) | {"sets": new_sets}
        upsert_keys = dict.fromkeys(WAREHOUSE, changed_card_keys) | {
            "sets": changed_set_ids
        }
        if not changed_set_ids.isEmpty():
            cards = prefilter_by_array_ids(
                store.read("cards"), "printings", changed_set_ids
            )
            candidate_keys, metrics = scratch.save_measured(
                _first_printing_candidates(cards, set_changes)
            )
            cards = bloom_filter_by_keys(
                cards, candidate_keys, ["card_key"], metrics["row_count"]
            )
            printing_updates, metrics = scratch.save_measured(
                _recompute_first_printings(cards, changed_card_keys, all_sets)
            )
            cards = bloom_filter_by_keys(
                cards, printing_updates, ["card_key"], metrics["row_count"]
            )
            updated_cards = cards.drop(*FIRST_PRINTING_COLUMNS).join(
                printing_updates, "card_key"
            )
            upsert_rows["cards"] = upsert_rows["cards"].unionByName(updated_cards)
            upsert_keys["cards"] = changed_card_keys.union(
                printing_updates.select("card_key")
            )

        validate_schemas(lake, upsert_rows, WAREHOUSE)
        version_upserts = {
            CARD_VERSIONS: Upsert(
                card_changes.select("card_key", *VERSION_COLUMNS), changed_card_keys
            ),
            SET_VERSIONS: Upsert(
                set_changes.select("id", *VERSION_COLUMNS), changed_set_ids
            ),
        }
        table_upserts = {
            name: Upsert(upsert_rows[name], upsert_keys[name]) for name in WAREHOUSE
        }
        commit_warehouse(lake, table_upserts | version_upserts)


def _first_printing_candidates(cards: DataFrame, set_changes: DataFrame) -> DataFrame:
    """Return each card's key once per changed set that could affect its first printing.

    A set qualifies if it is the card's first printing and its release date changed or was removed,
    or if it is another of the card's sets and is now dated on or before the first printing.
    """
    new_date = when(col("verdict") == KEPT, col("release_date"))
    set_dates = set_changes.select(
        col("id").alias("set_id"), new_date.alias("new_date")
    )
    card_printings = cards.select("card_key", "printings", *FIRST_PRINTING_COLUMNS)
    may_change_first_printing = """
        CASE
            WHEN first_printing_date IS NULL THEN new_date IS NOT NULL
            WHEN set_id = first_printing_set THEN new_date IS DISTINCT FROM first_printing_date
            ELSE new_date <= first_printing_date
        END
    """
    card_set_pairs = explode_join(
        card_printings, ["card_key"], "printings", set_dates, on="set_id"
    )
    return card_set_pairs.where(may_change_first_printing).select("card_key")


def _recompute_first_printings(
    cards: DataFrame, changed_card_keys: DataFrame, all_sets: DataFrame
) -> DataFrame:
    """Return the first printings that changed, excluding cards in ``changed_card_keys``.

    The recomputation needs only each card's key and printings.
    """
    first_printing = struct(*FIRST_PRINTING_COLUMNS)
    card_printings = cards.select(
        "card_key", "printings", first_printing.alias("before")
    )
    return (
        with_first_printing(card_printings, all_sets)
        .where(first_printing != col("before"))
        .select("card_key", *FIRST_PRINTING_COLUMNS)
        .join(changed_card_keys, "card_key", "left_anti")
    )
