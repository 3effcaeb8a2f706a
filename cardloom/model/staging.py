"""Flatten in-scope cards and sets into five typed staging tables without a shuffle.

The card functions expect a DataFrame with ``card_key`` and ``faces`` columns.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from cardloom.functions.nested import array_count, distinct_tags
from cardloom.functions.text import coalesce_non_blank, slug_key
from cardloom.model.specs import SETS, STAGED_CARDS, STAGED_FACES
from cardloom.model.vocabulary import TYPE_LISTS
from cardloom.operators.conform import conform

# Maps each card-level column to its source field on the front face.
CARD_LEVEL_FIELDS = {
    "name": "name",
    "layout": "layout",
    "mana_value": "manaValue",
    "edh_rec_rank": "edhrecRank",
    "has_alt_deck_limit": "hasAlternativeDeckLimit",
    "is_game_changer": "isGameChanger",
    "is_reserved": "isReserved",
    "color_identity": "colorIdentity",
    "printings": "printings",
    "legalities": "legalities",
    "rulings": "rulings",
}

_FRONT_FACE_SQL = "get(faces, 0)"
_COPIED_FACE_FIELDS = (
    "side",
    "colors",
    "defense",
    "loyalty",
    "power",
    "text",
    "toughness",
    "type",
)


@cache
def _card_id() -> Column:
    return slug_key(col("card_key"))


def with_card_id(cards_df: DataFrame) -> DataFrame:
    """Add the human-readable ``card_id`` column if it is missing."""
    return (
        cards_df
        if "card_id" in cards_df.columns
        else cards_df.withColumn("card_id", _card_id())
    )


def face_count() -> Column:
    """Count a card's faces using ``layout``, which the scope filters already read."""
    return array_count(col("faces.layout"))


def front(field: str) -> Column:
    """Return a field of the card's first face, or null if it has no faces."""
    return expr(f"{_FRONT_FACE_SQL}.{field}")


@cache
def card_keywords() -> Column:
    """Return the card's distinct keywords, which the source stores on the front face."""
    return distinct_tags(front("keywords"))


def _explode_faces(
    cards_df: DataFrame, fields: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Explode cards into one row per face with the given fields.

    Each field is indexed from its own array to preserve nested schema pruning. Exploding the face
    structs directly would read every field, regardless of which ones are used downstream.
    """
    key_cols = ["card_key", "card_id"]
    field_exprs = (f"{field}[position] AS {field}" for field in fields)
    return (
        with_card_id(cards_df)
        .selectExpr(
            *key_cols,
            *(f"faces.{field} AS {field}" for field in ("layout", *fields)),
            *carry,
        )
        .selectExpr("*", "posexplode(layout) AS (position, face_layout)")
        .selectExpr(*key_cols, "bigint(position) AS face_index", *field_exprs, *carry)
    )


@cache
def _face_values() -> dict[str, Column]:
    return {
        "name": coalesce_non_blank(col("faceName"), col("name"), blank=""),
        "mana_value": coalesce_non_blank(
            col("faceManaValue"), col("manaValue"), blank=0
        ),
        "mana_cost": col("manaCost"),
    }


def stage_cards(cards_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build one typed row per card from its front face, passing through the ``carry`` columns."""
    front_exprs = (
        f"{_FRONT_FACE_SQL}.{field} AS {column}"
        for column, field in CARD_LEVEL_FIELDS.items()
    )
    flat_df = with_card_id(cards_df).selectExpr(
        "card_key", "card_id AS id", *front_exprs, *carry
    )
    return conform(flat_df, STAGED_CARDS)


def stage_faces(cards_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build one typed row per face, falling back to the card's name and mana value."""
    fields = (
        "faceName",
        "name",
        "faceManaValue",
        "manaValue",
        "manaCost",
        *_COPIED_FACE_FIELDS,
    )
    flat_df = _explode_faces(cards_df, fields, carry).withColumns(_face_values())
    return conform(flat_df.selectExpr(*STAGED_FACES.columns, *carry), STAGED_FACES)


def stage_keywords(cards_df: DataFrame) -> DataFrame:
    """Build one row per card and distinct keyword."""
    return with_card_id(cards_df).select(
        "card_key", "card_id", explode(card_keywords()).alias("keyword")
    )


def stage_types(cards_df: DataFrame) -> DataFrame:
    """Build one row per face and distinct type, supertype or subtype."""
    key_cols = ["card_key", "card_id", "face_index"]
    type_arrays = [
        col(field).alias(type_kind) for type_kind, field in TYPE_LISTS.items()
    ]
    return (
        _explode_faces(cards_df, list(TYPE_LISTS.values()))
        .unpivot(key_cols, type_arrays, "type_kind", "listed")
        .select(
            *key_cols, "type_kind", explode(distinct_tags(col("listed"))).alias("type")
        )
    )


def stage_sets(
    sets_df: DataFrame,
    carry: Sequence[str] = (),
    failure_flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one typed row per raw set record. The set size may be numeric or a string."""
    renamed_df = sets_df.selectExpr(
        "code AS id",
        "parent_code AS parent_set",
        "name",
        "release_date",
        "block",
        "set_type AS type",
        "total_set_size AS total_cards",
        *carry,
    )
    return conform(renamed_df, SETS, failure_flags)


def build_staging_tables(
    cards_df: DataFrame, sets_df: DataFrame
) -> dict[str, DataFrame]:
    """Build all five staging tables from the in-scope cards and sets."""
    return {
        "cards": stage_cards(cards_df),
        "faces": stage_faces(cards_df),
        "keywords": stage_keywords(cards_df),
        "types": stage_types(cards_df),
        "sets": stage_sets(sets_df),
    }
