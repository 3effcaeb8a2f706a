"""Pure-Python reference implementation of archive extraction that reads each archive in full."""

import hashlib
import json
import lzma

import pyarrow.parquet as pq

from cardloom.sources.schemas import SET_DOCUMENT_NAMES
from cardloom.sources.tables import table_path


def load_archives(data_dir: str) -> list[dict]:
    """Return the archives ordered by ID, each with its ``status``, ``text`` and ``entries``."""
    rows = (
        pq.read_table(table_path(data_dir, "source_archives"))
        .sort_by("archive_id")
        .to_pylist()
    )
    return [row | {"text": None, "entries": {}} | _open_archive(row) for row in rows]


def get_latest_cards(data_dir: str) -> dict[str, list | None]:
    """Return the faces from the latest delivered record for each card key."""
    return dict(
        entry
        for row in _load_dataset_archives(data_dir, "cards")
        for entry in row["entries"].items()
    )


def get_latest_sets(data_dir: str) -> list[dict]:
    """Return the latest delivered record for each non-null set code."""
    records = (
        record
        for row in _load_dataset_archives(data_dir, "sets")
        for record in row["entries"].values()
    )
    by_code = {record["code"]: record for record in records}
    return [record for code, record in by_code.items() if code is not None]


def _load_dataset_archives(data_dir: str, dataset: str) -> list[dict]:
    return [row for row in load_archives(data_dir) if row["dataset"] == dataset]


def _open_archive(row: dict) -> dict:
    if row["content"] is None:
        return {"status": "no_content"}
    if not (sidecar_fields := (row["sidecar"] or "").split()):
        return {"status": "no_sidecar"}
    if sidecar_fields[0] != hashlib.sha256(row["content"]).hexdigest():
        return {"status": "mismatch"}
    try:
        text = lzma.decompress(row["content"], lzma.FORMAT_XZ).decode()
        document = json.loads(text, parse_constant=int)
    except lzma.LZMAError:
        return {"status": "bad_archive"}
    except ValueError:
        return {"status": "bad_json"}
    if not isinstance(document, dict | list):
        return {"status": "bad_json"}
    return {
        "status": "extracted",
        "text": text,
        "entries": _extract_entries(row["dataset"], document),
    }


def _extract_entries(dataset: str, document: dict | list) -> dict:
    data = document.get("data", document) if isinstance(document, dict) else document
    if dataset == "cards" and isinstance(data, dict):
        return data
    if dataset == "sets" and isinstance(data, list):
        return {
            index: {
                name: (record or {}).get(field)
                for name, field in SET_DOCUMENT_NAMES.items()
            }
            for index, record in enumerate(data)
        }
    return {}
