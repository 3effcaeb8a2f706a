"""Builders for source rows. All cards, sets, URLs and corrupt files are synthetic test data."""

import hashlib
import json
import lzma
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.model.catalog import SourceCatalog
from cardloom.session import create_report_df
from cardloom.sources.schemas import SOURCE_TABLES
from cardloom.sources.tables import table_path

# A Monday.
START = datetime(2026, 1, 5, tzinfo=UTC)


def face(**fields) -> dict:
    """Build a card face that is in scope by default; ``fields`` override the defaults."""
    return {"legalities": {"modern": "Legal"}, **fields}


def creature(power, toughness, cost, **fields) -> dict:
    stats = {"power": str(power), "toughness": str(toughness), "manaValue": float(cost)}
    return face(types=["Creature"], **stats, **fields)


def card(key: str, *faces: dict | None, **fields) -> dict:
    """Build a raw card with the given faces, or with a single face built from ``fields``."""
    return {
        "card_key": key,
        "source_file": "cards.json",
        "faces": list(faces) or [face(**fields)],
    }


def raw_set(code: str, release_date: str | None = "2000-01-01", **fields) -> dict:
    defaults = {
        "name": f"Set {code}",
        "set_type": "expansion",
        "release_date": release_date,
    }
    return {"code": code, **defaults, **fields}


def _feed_timestamps(hour: float, late_hours: float) -> dict:
    published = START + timedelta(hours=hour)
    return {
        "published_at": published,
        "received_at": published + timedelta(hours=late_hours),
    }


def upsert(
    feed_id: int, key: str | None, hour: float, faces, late_hours: float = 0
) -> dict:
    """Build a card upsert record; ``faces`` is JSON-encoded if a list, otherwise used as is."""
    faces_json = json.dumps(faces) if isinstance(faces, list) else faces
    record = {
        "feed_id": feed_id,
        "card_key": key,
        "change_kind": "upsert",
        "faces_json": faces_json,
    }
    return record | _feed_timestamps(hour, late_hours)


def delete(feed_id: int, key: str | None, hour: float) -> dict:
    return upsert(feed_id, key, hour, None) | {"change_kind": "delete"}


def set_change(feed_id: int, code: str | None, hour: float, **fields) -> dict:
    return {"feed_id": feed_id, **raw_set(code, **fields), **_feed_timestamps(hour, 0)}


def make_archive(archive_id: int, dataset: str, document=None, **fields) -> dict:
    """Build an archive row from a document or raw bytes, with a valid checksum by default."""
    payload = document if isinstance(document, bytes) else json.dumps(document).encode()
    content = fields.get("content", lzma.compress(payload, preset=0))
    name = f"{dataset}-{archive_id}.json.xz"
    return {
        "archive_id": archive_id,
        "archive_name": name,
        "dataset": dataset,
        "download_url": f"https://files.example/{name}",
        "landed_at": START,
        "content": content,
        "sidecar": f"{hashlib.sha256(content or b'').hexdigest()}  {name}\n",
        **fields,
    }


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    columns = StructType.fromDDL(ddl).names
    return create_report_df(spark, (dict(zip(columns, row)) for row in rows), ddl)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return create_report_df(spark, rows, SOURCE_TABLES[name].ddl)


def catalog(
    spark: SparkSession, cards: list[dict], sets: list[dict] = ()
) -> SourceCatalog:
    return SourceCatalog(
        table(spark, "raw_cards", cards), table(spark, "raw_sets", sets)
    )


def append_source_files(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named source table under ``folder``."""
    for name, rows in tables.items():
        path = Path(table_path(str(folder), name))
        path.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SOURCE_TABLES[name].ddl))
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        staging_path = path / "_incoming"
        pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
        staging_path.rename(path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(folder)
