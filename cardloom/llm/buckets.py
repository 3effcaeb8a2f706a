"""Compare items that share an LSH bucket without materialising candidate pairs as rows.

Locality-sensitive hashing assigns each item to several buckets. An item that shares a bucket is
assigned to the *family* of the lowest item it collides with, so most near-duplicates end up in the
same family. Each family is partitioned into *blocks* of bounded load. A *tile* is either one block
or two blocks whose families share a bucket. A task compares a tile's members in memory and returns
one row per linked member. Each candidate pair is compared in exactly one tile, regardless of the
number and size of the buckets it shares.

The *members* DataFrame passed to these functions has the following columns:

- ``item``: a unique id of any orderable type; ``copies``: the number of rows it represents.
- ``content``: the value to compare; ``load``: the fraction of a block's memory it requires.
- ``home`` and ``buckets``, from ``find_shared_buckets``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cardloom.operators.graphs import connected_components
from cardloom.operators.joins import find_hot_keys, lookup_join, hash_salt, salted_join
from cardloom.sources.scratch import ScratchSpace

BLOCK_ITEMS = 1024
SAMPLING_INTERVAL = 16
_BOTH_SIDES, _LEFT, _RIGHT = range(3)


@dataclass(frozen=True)
class Tile:
    """Members to compare: every ``left`` index with every ``right``. The sides may be identical."""

    contents: pa.Array
    keys: pa.Array
    left: np.ndarray
    right: np.ndarray


# Returns the indices of a tile's linked pairs, each pair once. When only groups are needed, any
# subset of pairs that preserves connectivity is sufficient.
TileComparator = Callable[[Tile], tuple[np.ndarray, np.ndarray]]


def find_shared_buckets(items: DataFrame) -> DataFrame:
    """Find items that share a key, given a unique ``number`` and a list of ``keys`` per item.

    Each result has its shared ``buckets`` and its ``home``, a low item number from one of them.
    Hot buckets are detected up front by sampling. They are known to be shared, so their members
    do not need to be co-located and are salted to avoid skew.
    """
    entries = items.select("number", explode("keys").alias("key"))
    size_estimates = (
        entries.where(xxhash64("number") % SAMPLING_INTERVAL == 0)
        .groupBy("key")
        .agg(
            (count("*") * SAMPLING_INTERVAL).alias("size"),
            F.min("number").alias("busy_home"),
        )
    )
    hot_keys = broadcast(find_hot_keys(size_estimates, ["key", "busy_home"]))
    window = Window.partitionBy("salted_key")
    return (
        entries.join(hot_keys, "key", "left")
        .fillna({"_salts": 1})
        .withColumn(
            "salted_key", col("key").bitwiseXOR(hash_salt(["number"], col("_salts")))
        )
        .withColumns(
            {"size": count("*").over(window), "lowest": F.min("number").over(window)}
        )
        .where("size > 1 OR busy_home IS NOT NULL")
        .groupBy("number")
        .agg(
            expr("coalesce(min(busy_home), min(lowest)) AS home"),
            expr("collect_list(struct(key, _salts)) AS buckets"),
        )
    )


def count_links(
    members: DataFrame,
    compare: TileComparator,
    scratch: ScratchSpace,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each linked ``item``, its ``group`` (lowest item) and its ``links`` (linked copies).

    Exact counts require comparing every pair in a bucket, so the cost of a large bucket of distinct
    items is quadratic in its size. That work is distributed across all available tasks.
    """
    families = members.withColumn("family", 2 * col("home"))
    tile_links = scratch.save(
        _compute_tile_links(
            _replicate_to_tiles(families, members, scratch, block_items), compare
        )
    )
    return _resolve_groups(tile_links).join(
        tile_links.groupBy("item").agg(F.sum("links").alias("links")), "item"
    )


def cluster_linked_items(
    members: DataFrame,
    compare: TileComparator,
    scratch: ScratchSpace,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each linked ``item`` with its ``group``, the lowest item in its connected component.

    The first pass compares each block with itself and with its family's pivot (lowest) item.
    Members connected to the pivot need not be compared with each other again, so the cost of a
    large group of near-duplicates is linear in its size. A second pass compares the remaining pairs.
    """
    blocks = _assign_blocks(
        members.withColumn("family", col("home")), scratch, block_items
    )
    pivot_parts = when(
        blocks.item == blocks.pivot_item, sequence(lit(0), blocks.parts - 1)
    )
    tiles = blocks.withColumn(
        "part", explode(pivot_parts.otherwise(array("part")))
    ).withColumns({"tile": concat_ws(":", "family", "part"), "side": lit(_BOTH_SIDES)})
    intra_block_links = scratch.save(_compute_tile_links(tiles, compare))

    # Members that need no further comparison with each other get the odd family id, 2 * home + 1.
    connected = (
        intra_block_links.where("reaches_first")
        .groupBy("item")
        .agg(lit(True).alias("connected"))
    )
    family = expr("2 * home + int(parts = 1 OR connected IS TRUE) AS family")
    families = scratch.save(
        blocks.join(connected, "item", "left").select("item", "load", "buckets", family)
    )
    cross_block_links = _compute_tile_links(
        _replicate_to_tiles(families, members, scratch, block_items), compare
    )
    return _resolve_groups(intra_block_links.unionByName(cross_block_links))


def _resolve_groups(tile_links: DataFrame) -> DataFrame:
    components = connected_components(tile_links.selectExpr("item AS a", "lowest AS b"))
    return components.selectExpr("node AS item", "component AS group")


def _assign_blocks(
    families: DataFrame, scratch: ScratchSpace, block_items: int
) -> DataFrame:
    """Add each member's block index (``part``) and its family's block count (``parts``)."""
    total_load = F.sum(greatest("load", lit(1 / block_items)))
    large_families = scratch.save(
        families.groupBy("family")
        .agg(
            least(ceil(total_load), count("*")).alias("parts"),
            F.min("item").alias("pivot_item"),
        )
        .where("parts > 1")
    )
    with_block_counts = lookup_join(
        families, large_families, ["family"], ["item"], "left"
    ).fillna({"parts": 1})
    return with_block_counts.withColumn("part", pmod(xxhash64("item"), "parts"))


def _replicate_to_tiles(
    families: DataFrame, members: DataFrame, scratch: ScratchSpace, block_items: int
) -> DataFrame:
    """Replicate each member to one tile per block of every family it shares a bucket with."""
    entries = _assign_blocks(families, scratch, block_items).select(
        "*", inline("buckets")
    )
    bucket_families = entries.selectExpr(
        "key", "_salts", "family AS other", "parts"
    ).distinct()
    own_block, other_block = (
        concat_ws(":", *cols) for cols in (("family", "part"), ("other", "its_part"))
    )
    side = (
        when(own_block < other_block, _LEFT)
        .when(own_block > other_block, _RIGHT)
        .otherwise(_BOTH_SIDES)
    )
    return (
        salted_join(entries.drop("parts"), bucket_families, ["key"], spread_by=["item"])
        .where("other <> family OR family % 2 = 0")
        .select("item", "family", "part", "other", "parts")
        .distinct()
        .join(members, "item")
        .withColumn("its_part", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn(
            "tile",
            concat_ws(
                "|", least(own_block, other_block), greatest(own_block, other_block)
            ),
        )
        .withColumn("side", side)
    )


def _compute_tile_links(tiles: DataFrame, compare: TileComparator) -> DataFrame:
    """Return each linked ``item`` per tile, with its ``links`` and ``lowest`` connected item."""
    tile_rows = tiles.selectExpr(
        "tile", "item", "side", "copies", "content", "buckets.key AS keys"
    )
    output_template = tile_rows.selectExpr(
        "item", "item AS lowest", "0L AS links", "false AS reaches_first"
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_tiles(batches):
            yield _compare_tiles(batch, offsets, compare)

    sorted_rows = tile_rows.repartition("tile").sortWithinPartitions("tile", "item")
    return sorted_rows.mapInArrow(compare_partition, output_template.schema)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches with the offsets of their complete tiles, carrying the last tile forward."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        boundaries = (
            np.flatnonzero(pc.not_equal(batch["tile"][1:], batch["tile"][:-1])) + 1
        )
        offsets = [0, *boundaries.tolist()]
        yield batch, offsets
        carryover = [batch.slice(offsets[-1])]
    yield from ((batch, [0, len(batch)]) for batch in carryover)


def _compare_tiles(
    batch: pa.RecordBatch, offsets: list[int], compare: TileComparator
) -> pa.RecordBatch:
    contents, keys = batch["content"], batch["keys"]
    sides = batch["side"].to_numpy()
    copies = batch["copies"].to_numpy()
    roots = np.arange(len(batch))
    link_counts = np.zeros(len(batch), np.int64)
    for start, end in pairwise(offsets):
        left, right = (
            np.flatnonzero(sides[start:end] != side) for side in (_RIGHT, _LEFT)
        )
        if end - start > 1 and len(left) and len(right):
            src, dst = compare(Tile(contents[start:end], keys[start:end], left, right))
            roots[start:end] = start + label_components(end - start, src, dst)
            np.add.at(link_counts, start + src, copies[start + dst])
            np.add.at(link_counts, start + dst, copies[start + src])
    columns = {
        "item": batch["item"],
        "lowest": batch["item"].take(roots),
        "links": link_counts,
    }
    return pa.record_batch(columns | {"reaches_first": np.isin(roots, offsets)}).filter(
        link_counts > 0
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    parents = np.arange(num_nodes)
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
