"""Range-partitioned sorting of large tables, with rows compressed for the shuffle.

A shuffle compresses row-wise, so nested rows take several times their size in Parquet. Here each
task serializes its rows for an id range into a single Parquet blob, called a *bundle*. Each range
is small enough to sort in memory, which also avoids spills.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_set, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.functions.nested import array_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_IDS = 100_000
# Above this many ranges, a task has too few rows per range to benefit from compression.
MAX_RANGES = 2_000
_SAMPLES_PER_RANGE = 100
_PROBE_ROWS = 256
_BYTES_PER_BATCH = 2**26
_ROWS_PER_BATCH = 10_000
_BUNDLE_SCHEMA = pa.schema(
    {"range": pa.int32(), "side": pa.int32(), "bundle": pa.binary()}
)


@dataclass(frozen=True)
class ChildRollup:
    """Child ``rows`` and the ``aggregates`` to compute over them, keyed by column name.

    Supported aggregates are ``sum``, ``any``, ``count_distinct`` and ``first`` (by ``order``).
    """

    rows: DataFrame
    aggregates: Mapping[str, str]
    order: Sequence[str] = ()

    def grouped(self, key: Sequence[str]) -> DataFrame:
        """Aggregate the child rows to one row per key."""
        agg_funcs = {
            "sum": F.sum,
            "any": bool_or,
            "count_distinct": lambda name: array_count(collect_set(name)),
            "first": lambda name: min_by(name, struct(*self.order)),
        }
        agg_exprs = (
            agg_funcs[agg](name).alias(name) for name, agg in self.aggregates.items()
        )
        return self.rows.groupBy(*key).agg(*agg_exprs)


@dataclass(frozen=True)
class IdRanges:
    """Ranges of a string id. Each range after the first starts at one of the sorted ``bounds``."""

    bounds: tuple[str, ...]

    @classmethod
    def of(cls, ids: DataFrame) -> Self | None:
        """Split a single-column DataFrame of ids into even ranges of up to ~``RANGE_IDS`` rows.

        Return None when Spark's built-in sort is the better choice: for very small or very large
        inputs, or when a skewed id would overflow its range.
        """
        count = ids.count()
        if not RANGE_IDS < count <= RANGE_IDS * MAX_RANGES:
            return None
        num_ranges = max(
            math.ceil(count / RANGE_IDS),
            ids.sparkSession.sparkContext.defaultParallelism,
        )
        sample = ids.sample(
            min(num_ranges * _SAMPLES_PER_RANGE / count, 1.0), seed=0
        ).collect()
        sampled_ids = sorted(row[0] or "" for row in sample)
        starts = [
            sampled_ids[len(sampled_ids) * i // num_ranges] for i in range(num_ranges)
        ]
        return cls(tuple(starts[1:])) if len(set(starts)) == num_ranges else None

    def sort(
        self, rows: DataFrame, order: Sequence[str], distinct: bool = False
    ) -> DataFrame:
        """Sort rows by ``order``, which must start with the id, and deduplicate if ``distinct``."""

        def sort_range(table: pa.Table) -> pa.Table:
            if distinct:
                table = table.group_by(table.column_names, use_threads=False).aggregate(
                    []
                )
            return _sort_table(table, order)

        return self._by_range([rows], order, sort_range, rows.schema)

    def join(
        self, rows: DataFrame, totals: Sequence[ChildRollup], key: Sequence[str]
    ) -> DataFrame:
        """Sort rows by ``key``, which must start with the id, and left join the child rollups.

        Child rows are aggregated in their parent's partition, which avoids a separate shuffle.
        The join is null-safe, and rows without children get null aggregates.
        """
        rollup_fields = [
            field
            for rollup in totals
            for field in rollup.grouped(key).drop(*key).schema
        ]
        schema = StructType([*rows.schema, *rollup_fields])
        rollup_specs = [(dict(rollup.aggregates), rollup.order) for rollup in totals]

        def join_range(parent: pa.Table, *children: pa.Table) -> pa.Table:
            parent = _sort_table(parent, key)
            columns = parent.columns
            for table, (aggregates, order) in zip(children, rollup_specs):
                table, agg_specs = _sort_table(table, order) if order else table, list(
                    aggregates.items()
                )
                aggregated = table.group_by(key, use_threads=False).aggregate(agg_specs)
                indices = _lookup_indices(parent.select(key), aggregated.select(key))
                columns += [
                    aggregated[f"{name}_{agg}"].take(indices) for name, agg in agg_specs
                ]
            return pa.table(columns, schema.names)

        return self._by_range(
            [rows, *(rollup.rows for rollup in totals)], key, join_range, schema
        )

    def _by_range(
        self,
        sides: list[DataFrame],
        order: Sequence[str],
        transform: Callable,
        schema: StructType,
    ) -> DataFrame:
        """Shuffle range N to partition N and call ``transform`` on it with one table per side."""
        bounds, schema = np.array(self.bounds, object), schema.toNullable()
        arrow_schemas = [to_arrow_schema(side.schema.toNullable()) for side in sides]

        def pack(
            batches: Iterator[pa.RecordBatch], side: int
        ) -> Iterator[pa.RecordBatch]:
            for table in coalesce_batches(batches):
                table = _sort_table(table, order[:1])
                ids = table[order[0]].fill_null("").to_numpy()
                offsets = [0, *ids.searchsorted(bounds), len(ids)]
                for range_id, (start, end) in enumerate(pairwise(offsets)):
                    if start < end:
                        bundle = _serialize_bundle(table[start:end])
                        yield pa.record_batch(
                            [[range_id], [side], [bundle]], schema=_BUNDLE_SCHEMA
                        )

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables_by_side = [
                [arrow_schema.empty_table()] for arrow_schema in arrow_schemas
            ]
            for batch in batches:
                for side, bundle in zip(batch["side"].to_pylist(), batch["bundle"]):
                    tables_by_side[side].append(
                        unbundle(bundle).cast(arrow_schemas[side])
                    )
            if len(tables_by_side[0]) > 1:
                result = transform(*map(pa.concat_tables, tables_by_side)).select(
                    schema.names
                )
                yield from result.cast(to_arrow_schema(schema)).to_batches(
                    _ROWS_PER_BATCH
                )

        bundle_dfs = (
            df.mapInArrow(partial(pack, side=side), from_arrow_schema(_BUNDLE_SCHEMA))
            for side, df in enumerate(sides)
        )
        partitioned_df = reduce(DataFrame.union, bundle_dfs).repartitionById(
            len(bounds) + 1, "range"
        )
        return partitioned_df.mapInArrow(unpack, schema)


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of bounded size."""
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= _BYTES_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_bundle(table: pa.Table) -> bytes:
    """Serialize a table, delta-encoding strings with common prefixes, such as ids and names."""
    parquet_schema = pq.ParquetFile(pa.BufferReader(to_parquet_bytes(table[:0]))).schema
    delta_cols = [
        name
        for name in table.column_names
        if _has_common_prefixes(table[name][:_PROBE_ROWS])
    ]
    return to_parquet_bytes(
        table,
        use_dictionary=[
            leaf.path for leaf in parquet_schema if leaf.path not in delta_cols
        ],
        column_encoding=dict.fromkeys(delta_cols, "DELTA_BYTE_ARRAY"),
    )


def _has_common_prefixes(column: pa.ChunkedArray) -> bool:
    if column.type != pa.utf8():
        return False
    prefix_count = pc.count_distinct(pc.utf8_slice_codeunits(column, 0, 2)).as_py()
    return 8 * prefix_count <= pc.count_distinct(column).as_py()


def to_parquet_bytes(table: pa.Table, **encodings) -> bytes:
    """Serialize a table to a bundle, using the given Parquet writer options."""
    sink = pa.BufferOutputStream()
    metadata_options = {"write_statistics": False, "store_schema": False}
    pq.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=3,
        **metadata_options,
        **encodings,
    )
    return sink.getvalue().to_pybytes()


def unbundle(bundle: pa.BinaryScalar) -> pa.Table:
    """Deserialize a bundle into an Arrow table."""
    return pq.ParquetFile(pa.BufferReader(bundle.as_buffer())).read(use_threads=False)


def _sort_indices(table: pa.Table, order: Sequence[str]) -> np.ndarray:
    keys = [(name, "ascending") for name in order]
    return np.asarray(
        pc.sort_indices(table, sort_keys=keys, null_placement="at_start"), np.int64
    )


def _sort_table(table: pa.Table, order: Sequence[str]) -> pa.Table:
    return table.take(_sort_indices(table, order))


def _lookup_indices(keys: pa.Table, unique_keys: pa.Table) -> pa.Array:
    """Return the index in ``unique_keys`` of each of the sorted ``keys``, or null if absent."""
    # The sort is stable, so the row from unique_keys comes last in each run of equal keys.
    combined = pa.concat_tables([keys, unique_keys])
    indices = _sort_indices(combined, combined.column_names)
    is_last = np.append(~_equals_next(combined.take(indices)), True)
    matches = indices[is_last][np.cumsum(is_last) - is_last][indices < len(keys)] - len(
        keys
    )
    return pa.array(matches, mask=matches < 0)


def _equals_next(table: pa.Table) -> np.ndarray:
    """Compare each row except the last to the next row, using null-safe equality."""
    is_equal = np.ones(len(table) - 1, bool)
    for column in table.columns:
        values, next_values = column[:-1], column[1:]
        both_null = pc.and_(values.is_null(), next_values.is_null())
        is_equal &= np.asarray(pc.coalesce(pc.equal(values, next_values), both_null))
    return is_equal


def find_duplicate_candidates(
    sorted_df: DataFrame, key: Sequence[str], also: str
) -> DataFrame:
    """Return rows that may have a duplicate key or that match the SQL predicate ``also``.

    The input must be read from files sorted by ``key``, so equal keys are adjacent. A row between
    two rows of its file split that both have other keys is unique and is dropped before any shuffle.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_candidate_pair = _equals_next(batch.select(key)) | ~_equals_next(
                batch.select(["_split"])
            )
            keep_mask = np.append(is_candidate_pair, True) | np.append(
                True, is_candidate_pair
            )
            keep_mask |= batch["_also"].to_numpy(zero_copy_only=False)
            yield batch.drop_columns(["_split", "_also"]).filter(keep_mask)

    split_expr = "xxhash64(_metadata.file_path, _metadata.file_block_start) AS _split"
    flagged_df = sorted_df.selectExpr("*", split_expr, f"({also}) IS TRUE AS _also")
    return flagged_df.mapInArrow(filter_candidates, sorted_df.schema)
