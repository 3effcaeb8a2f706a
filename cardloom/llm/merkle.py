"""Merkle manifest for a corpus: a single root digest and an inclusion proof per document.

Each source has a tree over its documents, and a top-level tree combines the source subroots. Each
level is stored as a DataFrame of nodes with explicit positions. Siblings are at fixed offsets, so
they can be read with lag and lead without collecting a sibling group into a list.

Digests are lowercase hex SHA-256 strings. Parent nodes hash the hex text, not the raw bytes.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from cardloom.llm.frames import unpacked
from cardloom.operators.joins import lookup_join
from cardloom.operators.running import with_running_total
from cardloom.sources import files
from cardloom.sources.scratch import ScratchSpace
from cardloom.sources.sinks import write_parquet

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
# Sibling groups per window partition. Bounding the size prevents skew from very large sources.
RUNS_PER_WINDOW = 16

_MANIFEST_FILENAME = "manifest.json"
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row, encoding each field as "<byte length>:<text>", or "-" if it is null."""
    texts = (
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in fields
    )
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _digest(*(coalesce(field, lit("-")) for field in prefixed))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf digest and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step.before, node, step.after)
    )


def sibling_digests(proof: Column) -> Column:
    """Concatenate the sibling digests in a proof, bottom-up and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step.before, step.after)), ""
    )


def verify(proofs: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, recomputed from each row's current ``leaf``, and a ``verified`` flag.

    Requires ``proof`` and ``root`` columns. A null leaf yields a null root and fails verification.
    """
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof(leaf, F.col("proof"))
    )
    return recomputed.withColumn("verified", expr("(folded_root = root) IS TRUE"))


@dataclass(frozen=True)
class Manifest:
    """Materialized levels of the per-source trees and the top-level tree, leaves first."""

    source_levels: list[DataFrame]
    top_levels: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The root digest of the corpus, or None if the corpus is empty."""
        return next((node.digest for node in self.top_levels[-1].take(1)), None)

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``documents`` count and ``subroot`` digest."""
        return self.top_levels[0].selectExpr(
            "row.source", "row.documents", "digest AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, carried columns, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

        A proof has one step per hash on the path to the root, holding the siblings ``before`` and
        ``after`` the node. Proofs propagate top-down, so only one is shuffled per sibling group.
        """
        root = self.top_levels[-1].selectExpr(
            "tree",
            "position",
            f"CAST(array() AS {_PROOF_SCHEMA}) AS proof",
            "digest AS root",
        )
        subroots = _propagate_to_leaves(root, self.top_levels[:-1]).withColumns(
            {"tree": F.col("row.tree"), "position": lit(0), "subroot": F.col("digest")}
        )
        leaves = _propagate_to_leaves(subroots, self.source_levels[:-1])
        output_cols = {
            "leaf": "digest",
            "subroot": "subroot",
            "root": "root",
            "proof": "proof",
        }
        return unpacked(
            leaves, **{name: F.col(column) for name, column in output_cols.items()}
        )

    def changes_since(self, previous: Self) -> DataFrame:
        """Return each ``source`` and ``doc_id`` whose leaves differ from a previous manifest.

        A proof alone cannot identify these rows. ``change`` is added, removed or changed, based on
        the leaf counts ``n_added`` and ``n_removed``. A new duplicate counts as an addition, and a
        row that moves between sources is listed under both. Ids and sources are compared
        null-safely. Sources with an unchanged subroot are skipped. Both manifests must have been
        built from the same fields.
        """
        added = self._leaves_outside(previous).withColumn("gain", lit(1))
        removed = previous._leaves_outside(self).withColumn("gain", lit(-1))
        change = when(F.col("n_removed") == 0, "added").when(
            F.col("n_added") == 0, "removed"
        )
        return (
            added.union(removed)
            .groupBy("source", "doc_id", "digest")
            .agg(F.sum("gain").alias("gain"))
            .where("gain <> 0")
            .groupBy("source", "doc_id")
            .agg(
                expr("sum(greatest(gain, 0)) AS n_added"),
                expr("sum(greatest(-gain, 0)) AS n_removed"),
            )
            .withColumn("change", change.otherwise("changed"))
        )

    def save(self, folder: str) -> None:
        """Write the levels as Parquet to a folder that does not already contain a manifest.

        A metadata file with the root is written last as the commit marker, so an interrupted save
        is safe to retry.
        """
        spark = self.top_levels[0].sparkSession
        if files.exists(spark, manifest_path := f"{folder}/{_MANIFEST_FILENAME}"):
            raise FileExistsError(f"{folder} already holds a manifest")
        for kind, levels in vars(self).items():
            for height, level in enumerate(levels):
                write_parquet(level, f"{folder}/{kind}/{height}")
        heights = {kind: len(levels) for kind, levels in vars(self).items()}
        files.write_report(
            spark, manifest_path, {"root": self.root, "heights": heights}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a manifest written by ``save``."""
        if not files.exists(spark, manifest_path := f"{folder}/{_MANIFEST_FILENAME}"):
            raise FileNotFoundError(f"{folder} holds no finished manifest")
        levels = {
            kind: [
                spark.read.parquet(f"{folder}/{kind}/{height}")
                for height in range(count)
            ]
            for kind, count in json.loads(files.read_text(spark, manifest_path))[
                "heights"
            ].items()
        }
        return cls(**levels)

    def _leaves_outside(self, other: Self) -> DataFrame:
        """Return the leaves of sources whose subroot is different or missing in ``other``."""
        join_key_expr = "struct(row.source, digest) AS top"
        trees = (
            self.top_levels[0]
            .selectExpr(join_key_expr, "row.tree", "row.documents AS size")
            .join(other.top_levels[0].selectExpr(join_key_expr), "top", "left_anti")
        )
        sources = trees.select("tree", "top.source")
        leaves = lookup_join(
            self.source_levels[0], sources, ["tree"], ["position"], sizes=trees
        )
        return leaves.select("source", "row.doc_id", "digest")


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = FIELDS,
    carry: Sequence[Column | str] = (),
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Hash each row's ``fields`` once and build the Merkle trees over the resulting leaves.

    Within a ``source``, leaves are sorted by ``doc_id`` (nulls first), then by digest. Duplicate
    rows are separate leaves. Each group of ``fan_out`` nodes, including a partial last group, is
    hashed into a parent until one node remains. Subroots are sorted by source (nulls first) and
    combined the same way. Text is not shuffled unless it is listed in ``carry``, the columns
    passed through to the proofs.
    """
    if fan_out < 2:
        raise ValueError("a run must have room for at least two nodes")
    scratch = ScratchSpace(docs.sparkSession)
    row = struct("doc_id", *carry)
    row_id = monotonically_increasing_id()
    hashed = docs.select("source", "doc_id", leaf_digest(fields), row_id, row)
    sort_cols = ["source", "doc_id", "digest", "copy"]
    leaves = with_running_total(
        scratch.save(hashed.toDF(*sort_cols, "row")), "rank", lit(1), sort_cols
    )

    # Use the rank of each source's first leaf as its tree id, since the source itself may be null.
    leaves = leaves.withColumn(
        "key", concat_ws("", isnull("source").cast("string"), "source")
    )
    sources, metrics = scratch.save_measured(
        leaves.groupBy("key", "source").agg(
            F.min("rank").alias("tree"), F.count("*").alias("size")
        )
    )
    joined = lookup_join(
        leaves, sources.drop("source"), ["key"], ["rank"], sizes=sources
    )
    source_levels = _build_tree_levels(
        joined.withColumn("position", expr("rank - tree")), fan_out, scratch
    )

    subroots = source_levels[-1].select("tree", "digest").join(sources, "tree")
    top_leaves = with_running_total(subroots, "rank", lit(1), ["tree"]).selectExpr(
        "0L AS tree",
        "rank - 1 AS position",
        f"{metrics['row_count']}L AS size",
        "digest",
        "struct(tree, source, size AS documents) AS row",
    )
    return Manifest(source_levels, _build_tree_levels(top_leaves, fan_out, scratch))


def _digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _build_tree_levels(
    leaves: DataFrame, fan_out: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Build levels bottom-up until every tree is reduced to a single root node.

    ``position`` is a node's index among the ``size`` nodes of its ``tree`` at that level. Roots of
    shorter trees are promoted to the next level unchanged.
    """
    nodes = leaves.select("tree", "position", "size", "digest", "row")
    levels = []
    while True:
        level, metrics = scratch.save_measured(
            _with_siblings(nodes, fan_out), most=F.max("size")
        )
        levels.append(level)
        parent = when(level.size > 1, _digest(level.digest, level.after)).otherwise(
            level.digest
        )
        nodes = level.where("slot = 0").select(
            "tree",
            level.parent.alias("position"),
            expr(f"(size + {fan_out - 1}) div {fan_out} AS size"),
            parent.alias("digest"),
        )
        if (metrics["most"] or 0) <= fan_out:
            return [*levels, nodes]


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add ``parent``, the child index ``slot``, and sibling digests ``before`` and ``after``."""
    indexed = nodes.selectExpr(
        "*", f"position div {fan_out} AS parent", f"position % {fan_out} AS slot"
    )
    window = Window.partitionBy("tree", expr(f"parent div {RUNS_PER_WINDOW}")).orderBy(
        "position"
    )
    slot = indexed.slot
    group_size = least(lit(fan_out), indexed.size - indexed.parent * fan_out)
    offsets = range(1, fan_out)
    before = (when(slot >= i, lag("digest", i).over(window)) for i in reversed(offsets))
    after = (
        when(slot + i < group_size, lead("digest", i).over(window)) for i in offsets
    )
    siblings = {"before": concat_ws("", *before), "after": concat_ws("", *after)}
    return indexed.withColumns(siblings)


def _propagate_to_leaves(roots: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Propagate each root's columns to its leaves, prepending ``proof`` steps level by level."""
    paths = roots
    for level in reversed(levels):
        parents = paths.drop("digest", "row").withColumnRenamed("position", "parent")
        step = expr("if(size > 1, array(struct(before, after)), array())")
        paths = (
            level.hint("merge")
            .join(parents, ["tree", "parent"])
            .withColumn("proof", concat(step, "proof"))
            .drop("parent", "size", "slot", "before", "after")
        )
    return paths
