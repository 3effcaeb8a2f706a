"""Tests for archive extraction and ingestion. The corrupt files are synthetic."""

import json
import lzma
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.audits.raw_data import archives_to_refetch
from cardloom.changes.queries import delivery_diff
from cardloom.plans import queries
from cardloom.plans.extract import extract_raw_cards, extract, read_raw_documents
from cardloom.plans.lake import Lake
from cardloom.plans.reconcile import ReconciliationError, reconcile
from cardloom.sources.archives import open_archives, read_archive_files
from cardloom.sources.schemas import FACE_FIELDS
from cardloom.sources.store import Upsert
from cardloom.sources.tables import read_table, table_path
from cardloom.sources.unpacking import pieces, read_archive, decompress_chunks
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    executed_plans,
    index_by_key,
    records,
)
from tests.made_up import append_source_files, make_archive, face, table
from tests.plain_archives import get_latest_cards, get_latest_sets, load_archives

SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text(max_size=30)
)
NAMES = st.sampled_from(["data", "meta"]) | st.text(max_size=5)
VALUES = st.recursive(
    SCALARS, lambda children: st.lists(children) | st.dictionaries(NAMES, children)
)
DOCUMENTS = st.builds(
    json.dumps,
    st.dictionaries(NAMES, VALUES, max_size=4) | st.lists(VALUES, max_size=4),
    indent=st.sampled_from([None, 2]),
    ensure_ascii=st.booleans(),
)
deterministic = settings(derandomize=True, database=None, deadline=None)


def cut(text: str, chunk_bytes: int) -> list:
    return list(
        pieces(decompress_chunks(lzma.compress(text.encode(), preset=0), chunk_bytes))
    )


def describe_archive(content: bytes) -> dict:
    *_, metadata = read_archive(content)
    return metadata


@pytest.fixture(params=["messy_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@deterministic
@given(DOCUMENTS, st.integers(1, 40))
def test_document_round_trips_for_any_chunk_size(text, chunk_bytes):
    actual = cut(text, chunk_bytes)
    assert "".join(piece.lead + (piece.text or "") for piece in actual) == text
    assert actual == cut(text, 10**6)


@deterministic
@given(
    DOCUMENTS,
    st.integers(0),
    st.sampled_from(["", *',:"{}[]1x \\']),
    st.integers(1, 40),
)
def test_mutated_document_validation_matches_json_loads(
    text, position, replacement, chunk_bytes
):
    position %= len(text)
    mutated = text[:position] + replacement + text[position + 1 :]
    try:
        is_valid = isinstance(json.loads(mutated), dict | list)
    except ValueError:
        is_valid = False
    if is_valid:
        cut(mutated, chunk_bytes)
    else:
        with pytest.raises(ValueError):
            cut(mutated, chunk_bytes)


def test_reads_concatenated_xz_streams_and_rejects_invalid_content():
    first = lzma.compress(b"[1,")
    second = lzma.compress(b"2]")
    assert describe_archive(first + bytes(4) + second)["json_size_bytes"] == 5
    assert describe_archive(first)["status"] == "bad_json"
    assert describe_archive(first + second + b"junk")["status"] == "bad_archive"
    assert (
        describe_archive(lzma.compress(b"[]", lzma.FORMAT_ALONE))["status"]
        == "bad_archive"
    )


def test_truncated_archive_writes_no_documents(spark, lake):
    text = json.dumps({f"card {number}": [face()] for number in range(5000)}).encode()
    truncated = lzma.compress(text)[:-4]
    corrupt_archives = [
        make_archive(1, "cards", text[:-1]),
        make_archive(2, "cards", content=truncated),
    ]
    for buffer_bytes in (1000, 10**8):
        unpacked_df = open_archives(
            table(spark, "source_archives", corrupt_archives), held_bytes=buffer_bytes
        )
        assert "content" not in unpacked_df.columns and unpacked_df.count() == 2
    results = extract(lake, table(spark, "source_archives", corrupt_archives))
    assert index_by_key(results, "archive_id", "status") == {
        1: "bad_json",
        2: "bad_archive",
    }
    assert read_raw_documents(lake).isEmpty()


def test_document_exceeding_buffer_yields_same_rows(spark, messy_dir):
    archives = read_table(spark, messy_dir, "source_archives")
    assert_same_rows(open_archives(archives, held_bytes=1000), open_archives(archives))


def test_decompressed_text_is_written_once_without_shuffle_or_sort(
    harsh_spark, messy_dir, tmp_path
):
    with executed_plans(harsh_spark) as plans:
        archives = read_table(harsh_spark, messy_dir, "source_archives")
        extract(Lake(harsh_spark, str(tmp_path)), archives)
    assert len(plans) == 3 and sum("json#" in plan for plan in plans) == 1
    assert not any(re.search(r"\b(Exchange|Sort)\b", plan) for plan in plans)


def test_extract_overwrites_raw_layer_with_complete_valid_documents(
    spark, lake, folder
):
    extract(
        lake,
        table(spark, "source_archives", [make_archive(-1, "cards", {"Stale": []})]),
    )
    results = index_by_key(
        extract(lake, read_table(spark, folder, "source_archives")), "archive_id"
    )
    text_by_archive = defaultdict(str)
    for piece in records(read_raw_documents(lake).orderBy("piece")):
        text_by_archive[piece["archive_id"]] += piece["lead"] + (piece["json"] or "")

    expected = load_archives(folder)
    assert text_by_archive == {
        row["archive_id"]: row["text"] for row in expected if row["text"]
    }
    assert len(results) == len(expected)
    for row in expected:
        result = results[row["archive_id"]]
        assert result["status"] == row["status"]
        assert result["sha256_verified"] == row["status"].startswith(
            ("extracted", "bad")
        )
        assert result["json_size_bytes"] == (row["text"] and len(row["text"].encode()))
        document = json.loads(row["text"] or "[]")
        meta = isinstance(document, dict) and document.get("meta") or {}
        for field in ("date", "version"):
            assert result[f"data_{field}"] == (
                row["text"] and (meta.get(field) or "unknown")
            )
    provenance = index_by_key(
        spark.read.json(lake.path("raw", "provenance")), "archive_id"
    )
    assert set(provenance) == set(text_by_archive)
    assert all(
        row["source"] and row["ingested_at"][-6:] == "+00:00"
        for row in provenance.values()
    )


def test_card_and_set_documents_match_reference(spark, folder):
    expected_cards, expected_sets = [], []
    for row in load_archives(folder):
        source = {"archive_id": row["archive_id"]}
        for key, entry in row["entries"].items():
            if row["dataset"] == "sets":
                expected_sets.append(source | {"record_index": key} | entry)
                continue
            front_face = (entry or [None])[0] or {}
            mana_value = front_face.get("manaValue")
            face_fields = {
                "layout": front_face.get("layout"),
                "mana_value": None if mana_value is None else float(mana_value),
                "text": front_face.get("text"),
                "printings": front_face.get("printings"),
            }
            expected_cards.append(
                source | {"card_key": key, "face_count": len(entry or [])} | face_fields
            )
    assert_same_rows(queries.read_card_documents(spark, folder), expected_cards)
    assert_same_rows(queries.read_set_documents(spark, folder), expected_sets)


def write_delivery_tables(source_dir: str, target_dir: Path) -> str:
    cards = [
        {"card_key": key, "faces": faces}
        for key, faces in get_latest_cards(source_dir).items()
    ]
    return append_source_files(
        target_dir, raw_cards=cards, raw_sets=get_latest_sets(source_dir)
    )


def test_full_rebuild_uses_latest_records(spark, folder, tmp_path):
    expected = run_sql_definition(
        "card_design_features", write_delivery_tables(folder, tmp_path)
    )
    assert_same_rows(queries.full_rebuild(spark, folder), expected)


def test_reconciliation_traces_all_records_and_detects_warehouse_mismatches(
    spark, lake, tmp_path
):
    downloads = [
        make_archive(1, "cards", {"Owl": [face()], "Elk": [face()]}),
        make_archive(
            2,
            "cards",
            {"data": {"Owl": [face(isFunny=True)], "Fox": None, "Bee": [face()]}},
        ),
        make_archive(
            3,
            "sets",
            [{"code": "A"}, {"code": "A"}, {}, {"code": "B", "isOnlineOnly": True}],
        ),
        make_archive(4, "cards", {"Elk": []}, sidecar=None),
        make_archive(5, "tokens", {"Elk": []}),
    ]
    data_dir = append_source_files(tmp_path / "in", source_archives=downloads)
    assert sorted(queries.reconcile_delivery(spark, data_dir, lake.root).collect()) == [
        (1, "cards", "extracted", 2, 0, 1, 0, 1),
        (2, "cards", "extracted", 3, 0, 0, 2, 1),
        (3, "sets", "extracted", 4, 1, 1, 1, 1),
        (4, "cards", "no_sidecar", 0, 0, 0, 0, 0),
        (5, "tokens", "extracted", 0, 0, 0, 0, 0),
    ]

    store = lake.tables("warehouse")
    cards = store.read("cards")
    sets = store.read("sets")
    rename_upsert = Upsert(
        cards.replace("Elk", "Imp", "card_key"), cards.select("card_key")
    )
    store.commit(
        {"cards": rename_upsert, "sets": Upsert(sets.union(sets), sets.select("id"))}
    )
    with pytest.raises(ReconciliationError) as exc_info:
        reconcile(lake)
    for key, loaded, saved in [("Elk", 1, 0), ("Imp", 0, 1), ("A", 1, 2)]:
        assert f"'{key}', 'loaded': {loaded}, 'saved': {saved}" in str(exc_info.value)
    trace = records(spark.read.parquet(lake.path("audit", "trace")))
    assert Counter(row["archive_id"] for row in trace) == {1: 2, 2: 3, 3: 4}


def test_delivery_diff_reports_field_level_changes(spark, folder, tmp_path):
    def read_faces_by_key(data_dir: str) -> dict:
        rows = pq.read_table(table_path(data_dir, "raw_cards")).to_pylist(
            maps_as_pydicts="strict"
        )
        return {row["card_key"]: row["faces"] or [] for row in rows}

    def get_field_values(faces: list, name: str) -> dict:
        return {
            i: f[name]
            for i, f in enumerate(faces)
            if f is not None and f[name] is not None
        }

    current, expected = read_faces_by_key(folder), []
    for key, new in read_faces_by_key(write_delivery_tables(folder, tmp_path)).items():
        old = current.get(key, new)
        changed_fields = sorted(
            name
            for name in FACE_FIELDS
            if get_field_values(old, name) != get_field_values(new, name)
        )
        status = "changed" if changed_fields or len(old) != len(new) else "unchanged"
        status = status if key in current else "added"
        expected.append(
            {"card_key": key, "status": status, "changed_fields": changed_fields}
        )
    assert {row["status"] for row in expected} == {"added", "changed", "unchanged"}
    assert_same_rows(delivery_diff(spark, folder), expected)


def test_archive_ids_follow_file_modification_time(spark, lake, tmp_path):
    download_dir = tmp_path / "downloads" / "cards"
    download_dir.mkdir(parents=True)
    for landed_at, name in enumerate(["older", "newer", "unchecked"], start=1):
        archive = make_archive(0, "cards", {"Owl": [face(text=name)]})
        (download_dir / f"{name}.json.xz").write_bytes(archive["content"])
        os.utime(download_dir / f"{name}.json.xz", (landed_at, landed_at))
        if name != "unchecked":
            (download_dir / f"{name}.json.xz.sha256").write_text(archive["sidecar"])
    results = extract(lake, read_archive_files(spark, str(download_dir.parent)))
    assert (
        index_by_key(results, "archive_name", "status")["unchecked.json.xz"]
        == "no_sidecar"
    )
    [owl] = records(extract_raw_cards(read_raw_documents(lake)))
    assert owl["faces"][0]["text"] == "newer"


def test_url_needs_refetch_until_a_download_is_valid(spark):
    downloads = [
        make_archive(1, "sets", [], download_url="mended", sidecar="ab12"),
        make_archive(2, "sets", [], download_url="mended"),
        make_archive(3, "sets", [], download_url="broken", content=None),
        make_archive(4, "sets", b"[", download_url="broken"),
    ]
    actual = archives_to_refetch(table(spark, "source_archives", downloads)).collect()
    assert actual == [("broken", 2, "bad_json")]
