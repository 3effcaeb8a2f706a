"""Schemas and constraints for the staging and warehouse tables.

``card_key``, the card's full name in the source, is the unique identifier and join key. The
human-readable ``id`` can collide across cards; the declared keys use it so that data quality
checks report those collisions.
"""

from cardloom.model.vocabulary import COLOR_FLAGS, FORMAT_FLAGS
from cardloom.operators.conform import TableSpec
from cardloom.sources.schemas import FACE_FIELDS

STAGED_CARDS = TableSpec(
    {
        "card_key": "string",
        "id": "string",
        "name": "string",
        "layout": "string",
        "mana_value": "bigint",
        "edh_rec_rank": "bigint",
        "has_alt_deck_limit": "boolean",
        "is_game_changer": "boolean",
        "is_reserved": "boolean",
        "color_identity": "array<string>",
        "printings": "array<string>",
        "legalities": FACE_FIELDS["legalities"],
        "rulings": FACE_FIELDS["rulings"],
    },
    key=("id",),
    required=("id",),
    unfilled=("card_key", "layout", "edh_rec_rank"),
)

STAGED_FACES = TableSpec(
    {
        "card_key": "string",
        "card_id": "string",
        "face_index": "bigint",
        "name": "string",
        "side": "string",
        "colors": "array<string>",
        "defense": "string",
        "mana_value": "bigint",
        "loyalty": "string",
        "mana_cost": "string",
        "power": "string",
        "text": "string",
        "toughness": "string",
        "type": "string",
    },
    key=("card_id", "face_index"),
    required=("card_id", "face_index"),
    unfilled=(
        "card_key",
        "side",
        "defense",
        "loyalty",
        "mana_cost",
        "power",
        "toughness",
    ),
)

KEYWORDS = TableSpec(
    {"card_key": "string", "card_id": "string", "keyword": "string"},
    key=("card_id", "keyword"),
    required=("card_id",),
)

TYPES = TableSpec(
    {
        "card_key": "string",
        "card_id": "string",
        "face_index": "bigint",
        "type_kind": "string",
        "type": "string",
    },
    key=("card_id", "face_index", "type_kind", "type"),
    required=("card_id", "face_index"),
)

SETS = TableSpec(
    {
        "id": "string",
        "parent_set": "string",
        "name": "string",
        "release_date": "date",
        "block": "string",
        "type": "string",
        "total_cards": "bigint",
    },
    key=("id",),
    required=("id",),
    unfilled=("parent_set", "type"),
)

ROLLUP_COLUMNS = {
    "face_count": "bigint",
    "text_length": "bigint",
    "text_tokens": "bigint",
    "type_count": "bigint",
    "keyword_count": "bigint",
    "is_legendary": "boolean",
    **dict.fromkeys(COLOR_FLAGS, "boolean"),
    "color_count": "bigint",
    "is_colorless": "boolean",
    "is_mono": "boolean",
    "is_multi": "boolean",
}

LEGALITY_COLUMNS = {
    "legalities_count": "bigint",
    "rulings_count": "bigint",
    "printings_count": "bigint",
    **dict.fromkeys(FORMAT_FLAGS, "boolean"),
}

FIRST_PRINTING_COLUMNS = {"first_printing_set": "string", "first_printing_date": "date"}

CORE_CARDS = TableSpec(
    {
        **STAGED_CARDS.columns,
        **ROLLUP_COLUMNS,
        **LEGALITY_COLUMNS,
        **FIRST_PRINTING_COLUMNS,
    },
    key=STAGED_CARDS.key,
)

CORE_FACES = TableSpec(
    {
        **STAGED_FACES.columns,
        "power_num": "double",
        "toughness_num": "double",
        "loyalty_num": "double",
        "defense_num": "double",
        "pt_ratio": "double",
        "power_is_variable": "boolean",
        "toughness_is_variable": "boolean",
        "loyalty_is_variable": "boolean",
        "mana_cost_is_variable": "boolean",
        "is_colorless": "boolean",
        **dict.fromkeys(COLOR_FLAGS, "boolean"),
    },
    key=STAGED_FACES.key,
)

STAGING = {
    "cards": STAGED_CARDS,
    "faces": STAGED_FACES,
    "keywords": KEYWORDS,
    "types": TYPES,
    "sets": SETS,
}

WAREHOUSE = {
    "cards": CORE_CARDS,
    "card_faces": CORE_FACES,
    "keywords": KEYWORDS,
    "types": TYPES,
    "sets": SETS,
}


def key_order(spec: TableSpec) -> tuple[str, ...]:
    """Return the sort columns for writing a table; ``card_key`` breaks ties on colliding ids."""
    return (*spec.key, "card_key") if "card_key" in spec.columns else spec.key
