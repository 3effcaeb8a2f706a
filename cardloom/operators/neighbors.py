"""Approximate nearest neighbors by sorting points along several space-filling curves."""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from cardloom.operators.running import with_running_total

# Pickle this module's helpers by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_POINTS = 256
_BLOCKS_PER_GROUP = 64
_KEY_BITS = 60


def nearest_neighbors(
    points: DataFrame, num_neighbors: int, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Find approximate nearest neighbors for each row of ``id`` and standardized ``point``.

    Returns ``id``, a 1-based ``rank``, ``neighbor`` and their exact Euclidean ``distance``.

    Each curve is a Z-order over a different random rotation of the space. Points are sorted along
    it and compared with those in the same block and the two adjacent blocks; the nearest candidates
    across all curves are kept. Blocks are assigned by rank along the curve, so they are balanced for
    any distribution and depend only on the data, not on the cluster. The number of curves grows
    with the number of points to maintain recall.
    """
    num_points = points.count()
    curves = math.ceil(1.5 * math.log2(2 + num_points / block_points))
    projected = points.mapInArrow(
        partial(_project_onto_curves, curves=curves),
        "id string, point array<double>, curve int, position bigint",
    )
    ranked = with_running_total(projected, "rank", lit(1), ["curve", "position", "id"])
    block = expr(f"(rank - 1 - curve * {num_points}L) div {block_points}")
    # Blocks are searched in groups, with boundary blocks replicated to the adjacent group.
    groups = (floor((block + offset) / _BLOCKS_PER_GROUP) for offset in (-1, 0, 1))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        return _search_group(table.sort_by("id"), key[1].as_py(), num_neighbors)

    candidates = (
        ranked.select(
            "id", "point", "curve", block.alias("block"), array(*groups).alias("group")
        )
        .withColumn("group", explode(array_distinct("group")))
        .groupBy("curve", "group")
        .applyInArrow(search, "id string, neighbor string, distance double")
    )
    top_k = F.slice(
        sort_array(collect_set(struct("distance", "neighbor"))), 1, num_neighbors
    )
    return (
        candidates.groupBy("id")
        .agg(top_k.alias("best"))
        .select("id", posexplode("best"))
        .selectExpr("id", "bigint(pos + 1) AS rank", "col.neighbor", "col.distance")
    )


def _coordinates(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)


def _project_onto_curves(
    batches: Iterable[pa.RecordBatch], curves: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        coordinates = _coordinates(batch)
        for curve in range(curves):
            curve_ids = pa.array(np.full(len(batch), curve, np.int32))
            positions = pa.array(_z_order(coordinates, seed=curve))
            yield batch.append_column("curve", curve_ids).append_column(
                "position", positions
            )


def _z_order(coordinates: np.ndarray, seed: int) -> np.ndarray:
    """Rotate and shift the points, map each axis into (0, 1) and interleave the axes' bits."""
    dimensions = coordinates.shape[1]
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    transformed = coordinates @ rotation + rng.uniform(-0.5, 0.5, dimensions)
    remainder = 0.5 + 0.5 * transformed / (1.5 + np.abs(transformed))
    position = np.zeros(len(coordinates), np.int64)
    for bit in range(_KEY_BITS):
        axis = bit % dimensions
        remainder[:, axis], axis_bit = np.modf(2 * remainder[:, axis])
        position = 2 * position + axis_bit.astype(np.int64)
    return position


def _search_group(points: pa.Table, group: int, num_neighbors: int) -> pa.Table:
    [points] = points.combine_chunks().to_batches()
    blocks = points["block"].to_numpy()
    result_batches = (
        _search_block(
            points.filter(blocks == block),
            points.filter(abs(blocks - block) <= 1),
            num_neighbors,
        )
        for block in np.unique(blocks[blocks // _BLOCKS_PER_GROUP == group])
    )
    columns = {"id": pa.string(), "neighbor": pa.string(), "distance": pa.float64()}
    return pa.Table.from_batches(result_batches, pa.schema(columns))


def _search_block(
    block: pa.RecordBatch, candidates: pa.RecordBatch, num_neighbors: int
) -> pa.RecordBatch:
    """Find the nearest neighbors of each point in ``block``, excluding the point itself.

    ``candidates`` must include the block and be sorted by id.
    """
    candidate_ids, query_ids = (
        batch["id"].to_numpy(zero_copy_only=False) for batch in (candidates, block)
    )
    candidate_coords = _coordinates(candidates)
    query_coords = _coordinates(block)
    # Squared distances without the query point's squared norm, which does not affect the ranking.
    partial_distances = (candidate_coords * candidate_coords).sum(
        axis=1
    ) - 2 * query_coords @ candidate_coords.T
    partial_distances[
        np.arange(len(query_coords)), np.searchsorted(candidate_ids, query_ids)
    ] = np.inf
    k = min(num_neighbors, len(candidate_coords) - 1)
    nearest = np.argpartition(partial_distances, k, axis=1)[:, :k]
    return pa.record_batch(
        {
            "id": pa.array(np.repeat(query_ids, k), pa.string()),
            "neighbor": pa.array(candidate_ids[nearest.ravel()], pa.string()),
            "distance": np.linalg.norm(
                candidate_coords[nearest] - query_coords[:, None], axis=2
            ).ravel(),
        }
    )
