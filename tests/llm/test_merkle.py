"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import hashlib
from collections import defaultdict
from itertools import batched

import pytest
from pyspark.sql.functions import col, expr

from cardloom.llm.merkle import FIELDS, Manifest, build_manifest, leaf_digest, verify
from cardloom.llm.tables import DOCUMENTS_SCHEMA
from tests.comparing import assert_same_rows, index_by_key, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    CLASHING_NAMES,
    documents,
    with_clashing_columns,
)
from tests.made_up import make_df


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    values = (row[name] for name in FIELDS)
    return digest(
        *("-" if val is None else f"{len(str(val).encode())}:{val}" for val in values)
    )


def reference_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // fan_out], pos % fan_out
            proof.append(
                {
                    "before": "".join(group[:offset]),
                    "after": "".join(group[offset + 1 :]),
                }
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows: list[dict], fan_out: int = 16) -> list[dict]:
    by_source = defaultdict(list)
    for row in rows:
        source_key = () if row["source"] is None else (row["source"].encode(),)
        by_source[source_key].append(
            (row["doc_id"] is not None, row["doc_id"], reference_leaf_hash(row))
        )
    source_leaves = [sorted(leaves) for _, leaves in sorted(by_source.items())]
    trees = [
        reference_tree([leaf for *_, leaf in leaves], fan_out)
        for leaves in source_leaves
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for leaves, (subroot, proofs), subroot_proof in zip(
            source_leaves, trees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    ]


def test_proofs_match_reference_across_source_sizes(harsh_spark):
    # U+FF5E sorts before the emoji in UTF-8, and after it in UTF-16.
    sizes = {None: 2, "": 1, "true": 16, "B": 17, "～": 256, "😀": 257, "hot": 1100}
    sizes |= {f"small {i}": 1 + i % 3 for i in range(10)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 7919 % 2003 - 500, f"é {i}", "en", source, i)
        for i, source in enumerate(sources)
    ]
    docs = make_df(harsh_spark, rows, DOCUMENTS_SCHEMA)
    manifest = build_manifest(docs)
    expected = reference_proofs(records(docs))
    assert_same_rows(manifest.proofs(), expected)
    assert manifest.root == expected[0]["root"]
    assert index_by_key(manifest.subroots(), "source", "documents") == sizes


def test_edge_case_rows_get_proofs_and_only_tampered_rows_fail_verification(spark):
    texts = [*EDGE_CASE_TEXTS, "-", "same", "same", "other", "long " * 400_000]
    docs = documents(
        spark, texts, ids=[None, None, *range(len(texts) - 6), 50, 50, 50, 51]
    )
    docs = with_clashing_columns(
        docs.union(make_df(spark, [(None,) * 5], DOCUMENTS_SCHEMA))
    )
    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns[1:]
    ]
    proofs = build_manifest(docs, carry=passthrough_cols, fan_out=3).proofs()
    tampered_df = proofs.withColumn("text", expr("if(text = 'other', 'Other', text)"))
    actual = records(verify(tampered_df, leaf_digest()))
    expected = reference_proofs(records(docs), 3)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert [row["text"] for row in actual if not row["verified"]] == ["Other"]
    assert all(row[name] == name for row in actual for name in CLASHING_NAMES)


def test_single_document_root_equals_leaf_hash(spark):
    (actual,) = records(build_manifest(documents(spark, ["é"])).proofs())
    leaf = digest("1:0", "3:web", "2:en", "1:1", "2:é")
    assert actual == {
        "doc_id": 0,
        "leaf": leaf,
        "subroot": leaf,
        "root": leaf,
        "proof": [],
    }


def test_empty_table_has_no_root_or_proofs(spark):
    manifest = build_manifest(documents(spark, []))
    assert manifest.root is None and manifest.proofs().collect() == []


def test_saved_manifest_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    docs = documents(spark, map(str, range(20)))
    output_dir = str(tmp_path / "release")
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, output_dir)
    build_manifest(docs).save(output_dir)
    loaded = Manifest.load(spark, output_dir)
    assert all(output_dir in path for path in loaded.proofs().inputFiles())
    with pytest.raises(FileExistsError):
        loaded.save(output_dir)
    assert_same_rows(loaded.proofs(), reference_proofs(records(docs)))


def test_changes_since_reports_added_removed_and_changed_rows(harsh_spark, tmp_path):
    def make_manifest(*rows: tuple) -> Manifest:
        docs = make_df(harsh_spark, rows, "source string, doc_id bigint, text string")
        return build_manifest(docs, fields=["doc_id", "text"])

    unchanged = [
        ("still", 1, "a"),
        ("web", 2, None),
        ("web", 3, "copied"),
        (None, 4, "b"),
    ]
    before = make_manifest(
        *unchanged, ("web", 5, "lost"), (None, None, None), ("old", 6, "moved")
    )
    after = make_manifest(
        *unchanged, ("web", 3, "copied"), (None, None, ""), ("new", 6, "moved")
    )
    assert set(after.changes_since(before).collect()) == {
        ("web", 3, 1, 0, "added"),
        ("web", 5, 0, 1, "removed"),
        (None, None, 1, 1, "changed"),
        ("old", 6, 0, 1, "removed"),
        ("new", 6, 1, 0, "added"),
    }
    assert after.changes_since(after).collect() == []
    make_manifest().save(str(tmp_path))
    changes_since_empty = after.changes_since(
        Manifest.load(harsh_spark, str(tmp_path))
    ).collect()
    assert sum(row.n_added for row in changes_since_empty if row.change == "added") == 7


def test_rejects_fan_out_of_one(spark):
    with pytest.raises(ValueError, match="two nodes"):
        build_manifest(documents(spark, ["a", "b"]), fan_out=1)
