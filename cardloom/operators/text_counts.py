"""Exact distinct counts for the string columns of large tables.

Ids and names are nearly all unique, so map-side aggregation saves little. Here strings are hashed
into partitions (``share``), and each task shuffles one compressed bundle of counts per partition.
"""

import math
import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardloom.operators.ranges import coalesce_batches, to_parquet_bytes, unbundle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARE_TEXTS = 500_000
# Above this many partitions, a task has too few strings per partition to benefit from compression.
MAX_PARTITIONS = 4_000

_ENCODINGS = {
    "use_dictionary": ["column", "count"],
    "column_encoding": {"text": "DELTA_BYTE_ARRAY"},
}
_COUNTS_SCHEMA = "column int, measure double, rows bigint, kinds bigint, top bigint"


def choose_partition_count(tables: Sequence[DataFrame]) -> int | None:
    """Choose a partition count from the total cell count; None if there are too few or too many."""
    num_partitions = math.ceil(
        sum(df.count() * len(df.columns) for df in tables) / SHARE_TEXTS
    )
    return num_partitions if 1 < num_partitions <= MAX_PARTITIONS else None


def count_texts(tables: Sequence[DataFrame], shares: int) -> DataFrame:
    """Count strings by ``column`` and length (``measure``) in each of ``shares`` hash partitions.

    Input columns must be strings with integer names. Each group has its row count (``rows``),
    distinct count (``kinds``) and the frequency of its most common value (``top``). Equal strings
    hash to the same partition. Null strings have a null ``measure``.
    """
    pack = partial(_bundles, shares=shares)
    bundle_dfs = (df.mapInArrow(pack, "share int, bundle binary") for df in tables)
    by_partition = reduce(DataFrame.union, bundle_dfs).groupBy("share")
    return by_partition.applyInArrow(_aggregate_by_length, _COUNTS_SCHEMA)


def _bundles(
    batches: Iterator[pa.RecordBatch], shares: int
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        counts = pa.concat_tables(
            _count_values(table, name) for name in table.column_names
        )
        values = counts["text"].cast(pa.large_binary()).fill_null(b"").to_numpy()
        partition_ids = (
            np.fromiter(map(zlib.crc32, values), np.uint32, len(values)) % shares
        )
        counts = counts.take(np.argsort(partition_ids, kind="stable"))
        unique_ids, sizes = np.unique(partition_ids, return_counts=True)
        offsets = np.cumsum(sizes) - sizes
        bundles = [
            to_parquet_bytes(counts.slice(*span), **_ENCODINGS)
            for span in zip(offsets, sizes)
        ]
        yield pa.record_batch({"share": unique_ids.astype(np.int32), "bundle": bundles})


def _count_values(table: pa.Table, name: str) -> pa.Table:
    values, counts = pc.value_counts(table[name]).flatten()
    column_ids = np.full(len(values), int(name), np.int32)
    return pa.table({"column": column_ids, "text": values, "count": counts})


def _aggregate_by_length(bundles: pa.Table) -> pa.Table:
    partial_counts = pa.concat_tables(map(unbundle, bundles["bundle"]))
    counts = partial_counts.group_by(["column", "text"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    with_length = counts.append_column(
        "measure", pc.utf8_length(counts["text"]).cast(pa.float64())
    )
    agg_aliases = {"sum": "rows", "count": "kinds", "max": "top"}
    return (
        with_length.group_by(["column", "measure"], use_threads=False)
        .aggregate([("count_sum", agg) for agg in agg_aliases])
        .rename_columns({f"count_sum_{agg}": name for agg, name in agg_aliases.items()})
    )
