"""Explicit schemas for the source tables. Schema inference is never used."""

from cardloom.operators.conform import TableSpec

# Card face fields. Names match the source documents.
FACE_FIELDS = {
    "name": "string",
    "faceName": "string",
    "side": "string",
    "layout": "string",
    "manaCost": "string",
    "type": "string",
    "text": "string",
    "power": "string",
    "toughness": "string",
    "loyalty": "string",
    "defense": "string",
    "manaValue": "double",
    "faceManaValue": "double",
    "edhrecRank": "bigint",
    "hasAlternativeDeckLimit": "boolean",
    "isGameChanger": "boolean",
    "isReserved": "boolean",
    "isFunny": "boolean",
    "colors": "array<string>",
    "colorIdentity": "array<string>",
    "keywords": "array<string>",
    "types": "array<string>",
    "supertypes": "array<string>",
    "subtypes": "array<string>",
    "printings": "array<string>",
    "legalities": "map<string,string>",
    "rulings": "array<struct<date:string,text:string>>",
}
FACES_TYPE = f"array<struct<{TableSpec(FACE_FIELDS).ddl}>>"

# Maps each set column to its field name in the source documents.
SET_DOCUMENT_NAMES = {
    "code": "code",
    "name": "name",
    "parent_code": "parentCode",
    "block": "block",
    "set_type": "type",
    "release_date": "releaseDate",
    "total_set_size": "totalSetSize",
    "is_online_only": "isOnlineOnly",
}

RAW_CARDS = TableSpec(
    {"card_key": "string", "source_file": "string", "faces": FACES_TYPE}
)

RAW_SETS = TableSpec(
    {
        "code": "string",
        "name": "string",
        "parent_code": "string",
        "block": "string",
        "set_type": "string",
        "release_date": "string",
        "total_set_size": "bigint",
        "is_online_only": "boolean",
    }
)

SOURCE_ARCHIVES = TableSpec(
    {
        "archive_id": "bigint",
        "archive_name": "string",
        "dataset": "string",
        "download_url": "string",
        "landed_at": "timestamp",
        "content": "binary",
        "sidecar": "string",
    }
)

CARD_FEED = TableSpec(
    {
        "feed_id": "bigint",
        "card_key": "string",
        "change_kind": "string",
        "faces_json": "string",
        "published_at": "timestamp",
        "received_at": "timestamp",
    }
)

SET_FEED = TableSpec(
    {
        "feed_id": "bigint",
        **RAW_SETS.columns,
        "total_set_size": "string",
        "published_at": "timestamp",
        "received_at": "timestamp",
    }
)

SOURCE_TABLES = {
    "raw_cards": RAW_CARDS,
    "raw_sets": RAW_SETS,
    "source_archives": SOURCE_ARCHIVES,
    "card_feed": CARD_FEED,
    "set_feed": SET_FEED,
}
