"""Validate the card change feed and merge it into a stored catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    when,
)

from cardloom.changes.versions import (
    VERSION_COLUMNS,
    origin,
    filter_unapplied_records,
    with_empty_version,
)
from cardloom.model.catalog import card_designs
from cardloom.model.scope import card_verdict
from cardloom.operators.aggregates import latest_per_key, with_column_computed_once
from cardloom.operators.rules import KEPT
from cardloom.sources.schemas import CARD_FEED, FACES_TYPE
from cardloom.sources.scratch import ScratchSpace, materialize
from cardloom.sources.sinks import write_parquet
from cardloom.sources.store import Replace, TableStore, Upsert

IS_VALID_RECORD = "status IN ('upsert', 'delete')"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A payload cannot contain its own hash, so no record can forge this sentinel.
_END_SENTINEL = "sha2(faces_json, 256)"


def _parse_faces(faces_json: Column) -> Column:
    """Parse a JSON array of faces, appending a sentinel array to mark the end of the input.

    Otherwise, ``from_json`` would accept a single object as an array and ignore trailing content.
    """
    wrapped_json = concat(
        lit("["), faces_json, lit(',[{"name":"'), expr(_END_SENTINEL), lit('"}]]')
    )
    return from_json(wrapped_json, f"array<{FACES_TYPE}>", _STRICT_JSON_OPTIONS)


def parse_card_feed(feed: DataFrame) -> DataFrame:
    """Add ``status`` to each feed row and parse ``faces`` for upserts. Supports streaming input.

    The status is ``upsert`` or ``delete`` for valid records, and ``no_key``, ``bad_kind`` or
    ``bad_json`` for invalid ones. Only invalid records retain ``faces_json``.
    """
    upsert_json = expr(
        "if(card_key IS NOT NULL AND change_kind = 'upsert', faces_json, NULL)"
    )
    is_fully_parsed = (
        f"array_size(parsed) = 2 AND get(get(parsed, 1), 0).name = {_END_SENTINEL}"
    )
    status_expr = """
        CASE
            WHEN card_key IS NULL THEN 'no_key'
            WHEN change_kind = 'delete' THEN 'delete'
            WHEN change_kind IS DISTINCT FROM 'upsert' THEN 'bad_kind'
            WHEN faces IS NULL THEN 'bad_json'
            ELSE 'upsert'
        END
    """
    return (
        with_column_computed_once(feed, "parsed", _parse_faces(upsert_json))
        .withColumn("faces", expr(f"if({is_fully_parsed}, get(parsed, 0), NULL)"))
        .withColumn("status", expr(status_expr))
        .withColumn("faces_json", expr(f"if({IS_VALID_RECORD}, NULL, faces_json)"))
        .drop("parsed")
    )


def get_invalid_records(parsed_feed: DataFrame) -> DataFrame:
    """Return deduplicated invalid records with their original columns and status."""
    return (
        parsed_feed.where(f"NOT {IS_VALID_RECORD}")
        .select(*CARD_FEED.columns, "status")
        .distinct()
    )


def validate_card_feed(feed: DataFrame, output_dir: str) -> DataFrame:
    """Validate the feed and return each record's status, face count and scope verdict.

    Invalid records are quarantined under ``output_dir``. The JSON is parsed once, and redelivered
    records are deduplicated only after the payload has been dropped.
    """
    report_columns = {
        "face_count": array_size("faces").cast("bigint"),
        "verdict": when(col("status") == "upsert", card_verdict()),
    }
    records = materialize(
        parse_card_feed(feed).withColumns(report_columns).drop("faces")
    )
    write_parquet(get_invalid_records(records), f"{output_dir}/quarantine")
    return records.select("feed_id", "card_key", "status", *report_columns).distinct()


def latest_card_records(parsed_feed: DataFrame) -> DataFrame:
    """Return the version and ``faces`` (null for deletes) of each card's latest valid record."""
    valid_records = parsed_feed.where(IS_VALID_RECORD).select(
        "card_key", *VERSION_COLUMNS, "faces"
    )
    return latest_per_key(valid_records, ["card_key"], VERSION_COLUMNS)


def filter_in_scope_records(records: DataFrame) -> DataFrame:
    """Return the records for in-scope cards. Records without faces are always excluded."""
    return records.where(card_verdict() == KEPT)


def build_record_designs(feed: DataFrame) -> DataFrame:
    """Convert each valid record to a card design with its version and ``is_kept`` scope flag."""
    records = (
        parse_card_feed(feed)
        .where(IS_VALID_RECORD)
        .withColumn("is_kept", card_verdict() == KEPT)
    )
    return card_designs(records, carry=["is_kept", *VERSION_COLUMNS])


def init_card_catalog(store: TableStore, raw_cards: DataFrame) -> None:
    """Initialize the ``cards`` table from a snapshot of raw cards, as the target for later merges."""
    snapshot = with_empty_version(raw_cards).selectExpr(
        "card_key",
        *VERSION_COLUMNS,
        "faces",
        "true AS in_snapshot",
        "false AS is_deleted",
    )
    store.commit({"cards": Replace(snapshot, key=["card_key"], defer_buckets=True)})


def merge_card_changes(store: TableStore, feed: DataFrame) -> None:
    """Merge feed rows into the stored catalog, writing only the changed cards.

    Deleted cards are kept as versioned tombstones so that an older record cannot restore them.
    """
    store.require(["cards"])
    with ScratchSpace(store.spark) as scratch:
        latest_records = scratch.save(latest_card_records(parse_card_feed(feed)))
        changes = filter_unapplied_records(
            latest_records, store, "cards", "card_key", carry=["in_snapshot"]
        ).withColumns(
            {"in_snapshot": expr("in_snapshot IS TRUE"), "is_deleted": isnull("faces")}
        )
        store.commit({"cards": Upsert(changes, changes.select("card_key"))})


def merged_cards(store: TableStore) -> DataFrame:
    """Return non-deleted cards, labeled as untouched, updated or inserted since the snapshot."""
    cards = store.read("cards").where("NOT is_deleted")
    return cards.select("card_key", origin(), "feed_id", "faces")
