"""Incrementally maintain set profiles as cards are inserted, updated and deleted.

Profiles are stored as exact sums. When a card changes, its stored contribution is retracted from
its sets and the new one is added, so a batch touches only its own cards and their sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from cardloom.changes.card_feed import build_record_designs
from cardloom.changes.versions import (
    VERSION_COLUMNS,
    filter_unapplied_records,
    with_empty_version,
)
from cardloom.model.catalog import Catalog
from cardloom.operators.aggregates import latest_per_key
from cardloom.sources.store import Replace, TableStore, Upsert, Write
from cardloom.streaming.batches import (
    MicroBatch,
    compute_running_sums,
    start_micro_batches,
)

# Columns that define a card's contribution to each set it lists.
_INPUT_COLUMNS = (
    "printings",
    "mana_value",
    "design_complexity_score",
    "is_creature",
    "is_multi",
)

_SUM_EXPRS = (
    "sum(sign) AS paper_constructed_cards_in_set",
    "sum(sign * int(mana_value IS NOT NULL)) AS costed_cards",
    "sum(sign * CAST(coalesce(mana_value, 0) AS decimal(28, 0))) AS total_mana_value",
    "sum(sign * design_complexity_score) AS total_complexity_score",
    "sum(sign * int(is_creature)) AS creature_cards",
    "sum(sign * int(is_multi)) AS multi_cards",
)
_MEAN_EXPRS = {
    "avg_mana_value": "try_divide(double(total_mana_value), costed_cards)",
    "avg_complexity_score": "total_complexity_score / paper_constructed_cards_in_set",
    "creature_type_share": "creature_cards / paper_constructed_cards_in_set",
    "multi_card_proportion": "multi_cards / paper_constructed_cards_in_set",
}


def start_set_profiles(
    catalog: Catalog,
    card_feed: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``profiles``, initialized from the catalog's cards. Catalog sets are static."""
    if "profiles" not in store:
        _save_snapshot(catalog, store)
    versions = build_record_designs(card_feed).select(
        "card_key",
        *VERSION_COLUMNS,
        when(col("is_kept"), struct(*_INPUT_COLUMNS)).alias("gives")
    )

    def plan_writes(batch: MicroBatch) -> dict[str, Write]:
        latest = latest_per_key(batch.rows, ["card_key"], VERSION_COLUMNS)
        changes = batch.scratch.save(
            filter_unapplied_records(latest, store, "cards", "card_key", ["given"])
        )
        signed_rows = changes.selectExpr(
            "stack(2, -1, given, 1, gives) AS (sign, given)"
        )
        deltas = batch.scratch.save(_aggregate_by_set(catalog, signed_rows))
        sums = compute_running_sums(store, "profiles", deltas, ["set_id"])
        cards = changes.selectExpr("card_key", *VERSION_COLUMNS, "gives AS given")
        return {
            "cards": Upsert(cards, changes.select("card_key")),
            "profiles": Upsert(_with_means(sums), deltas.select("set_id")),
        }

    return start_micro_batches(versions, store, plan_writes, every=trigger_interval)


def read_current_profiles(store: TableStore) -> DataFrame:
    """Return the stored profiles without their intermediate sum columns."""
    return store.read("profiles").select(
        "set_id", "paper_constructed_cards_in_set", *_MEAN_EXPRS
    )


def _save_snapshot(catalog: Catalog, store: TableStore) -> None:
    cards = with_empty_version(
        catalog.designs.withColumn("given", struct(*_INPUT_COLUMNS))
    )
    store.commit(
        {
            "cards": Replace(
                cards.select("card_key", *VERSION_COLUMNS, "given"), key=["card_key"]
            )
        }
    )
    sums = _aggregate_by_set(catalog, store.read("cards").withColumn("sign", lit(1)))
    store.commit({"profiles": Replace(_with_means(sums), key=["set_id"])})


def _aggregate_by_set(catalog: Catalog, signed_rows: DataFrame) -> DataFrame:
    exploded = signed_rows.select("sign", "given.*").withColumn(
        "set_id", explode("printings")
    )
    return catalog.of_kept_sets(exploded.groupBy("set_id").agg(*map(expr, _SUM_EXPRS)))


def _with_means(sums: DataFrame) -> DataFrame:
    means = {name: expr(sql) for name, sql in _MEAN_EXPRS.items()}
    return sums.where("paper_constructed_cards_in_set > 0").withColumns(means)
