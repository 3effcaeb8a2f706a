"""Similarity self-join on the SimHash fingerprints of lines, using pigeonhole blocking.

Based on the permuted tables of Manku, Jain and Das Sarma (2007). In each table, a few bits of the
coarse fingerprint assign a line to a *cell* (an LSH bucket). Within a cell, the fine fingerprint is
split into 42 blocks, each used as a join key. Fingerprints that differ in fewer than 42 bits always
share a block, and others do with a known probability. Candidate pairs are then filtered by length
and Hamming distance, so no text is shuffled.

Cell size stays constant as the corpus grows, which bounds each line's false positives per table.
This requires more cell bits, so tables are added to maintain recall. To avoid one shuffle per
table, tables are grouped into *deals* that share a bit prefix. The prefix identifies a line's
*shard*, which is the shuffle key, and each task splits its shard into the cells of each table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, count, pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cardloom.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    mix64,
)
from cardloom.llm.buckets import label_components
from cardloom.llm.edit_distance import edit_limit
from cardloom.llm.simhash import COARSE, FINE, FLIPS_PER_EDIT, SKETCH
from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import ScratchSpace

CELL_LINES = 2**17
# Guarantees enough cells for some parallelism, even on a small corpus.
MIN_CELL_BITS = 4
# Bounds task size: on average, a shard holds at most this many cells' worth of lines.
SHARD_CELLS = 16
BLOCK_BITS = 12
BLOCKS = FINE.bits // BLOCK_BITS
# Table groups are shuffled a few at a time to bound disk usage.
PERMUTATIONS_PER_PASS = 4
# A line with more matches than this is emitted in a cluster with them instead of pairwise.
LARGE_BUCKET_THRESHOLD = 8

# Lines are compared with their next sorted neighbors in bulk, until few of those are in range.
_MAX_NEIGHBORS = 16
_SPARSE_CANDIDATE_RATIO = 0.03
_PAIRS_PER_BATCH = 2**19
# Fraction of block collisions between similar lines that pass the partial-fingerprint prefilter.
_INTACT_FRACTION = 0.9


@dataclass(frozen=True)
class BlockJoin:
    """An LSH self-join whose tables are sized for the given number of distinct ``lines``.

    ``recall`` is the probability of finding a pair whose edit similarity is exactly
    ``min_similarity`` under worst-case edits. More similar pairs are almost always found.
    """

    lines: int
    min_similarity: float = 0.85
    recall: float = 0.95
    cell_lines: int = CELL_LINES

    @cached_property
    def cell_bits(self) -> int:
        """The number of bits in a cell ID."""
        return max(
            MIN_CELL_BITS, round(math.log2(max(self.lines, 1) / self.cell_lines))
        )

    @cached_property
    def shard_bits(self) -> int:
        """The number of low bits in a cell ID that identify its shard."""
        num_shards = max(self.lines, 1) / (SHARD_CELLS * self.cell_lines)
        return max(MIN_CELL_BITS, math.ceil(math.log2(num_shards)))

    @cached_property
    def tables_per_deal(self) -> int:
        """The number of tables per group: one, plus one per bit that splits a shard into cells."""
        return 1 + self.cell_bits - self.shard_bits

    @cached_property
    def radius(self) -> int:
        """The maximum Hamming distance between the fine fingerprints of a candidate pair."""
        return round(
            FINE.bits * (1 - FINE.agreement(self.min_similarity) + 2.4 * FINE.spread)
        )

    @cached_property
    def deals(self) -> int:
        """The number of table groups needed for ``recall``, given the variance in bit agreement."""
        z_scores = np.array(NormalDist().quantiles(32))
        coarse, fine = (
            np.minimum(
                config.agreement(self.min_similarity) + config.spread * z_scores, 1
            )
            for config in (COARSE, FINE)
        )
        cell_recall = 1 - (1 - _INTACT_FRACTION * fine**BLOCK_BITS) ** BLOCKS
        table_recall = np.outer(
            coarse ** (self.cell_bits - self.shard_bits), cell_recall
        )
        shard_recall = 1 - (1 - table_recall) ** self.tables_per_deal
        miss_rate = 1 - coarse[:, None] ** self.shard_bits * shard_recall
        return next(n for n in count(1) if np.mean(miss_rate**n) <= 1 - self.recall)

    @property
    def tables(self) -> int:
        """The total number of tables. Tables in the same group are numbered consecutively."""
        return self.deals * self.tables_per_deal

    def cells(self, coarse: np.ndarray, table: int) -> np.ndarray:
        """Return each coarse fingerprint's cell ID in ``table``. The low bits are the shard ID."""
        group, offset = divmod(table, self.tables_per_deal)
        prefix, remaining = np.split(
            _permutation(COARSE.bits, group), [self.shard_bits]
        )
        bit_idx = np.append(prefix, remaining[offset :: self.tables_per_deal])[
            : self.cell_bits
        ]
        return (coarse[:, bit_idx // 8] >> bit_idx % 8 & 1) @ (
            1 << np.arange(self.cell_bits)
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of sketch pairs passing the Hamming distance, parity and length filters."""
        max_edits = edit_limit(
            np.maximum(left["length"], right["length"]), self.min_similarity
        )
        return (
            (np.bitwise_count(left["fine"] ^ right["fine"]).sum(axis=-1) <= self.radius)
            & (
                np.bitwise_count(left["parity"] ^ right["parity"])
                <= FLIPS_PER_EDIT * max_edits
            )
            & (abs(left["length"] - right["length"]) <= max_edits)
        )

    def candidates(self, lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return (``number``, ``key``) rows for lines with a ``number`` and the ``sketch_columns``.

        Candidate near-duplicates share a key, which identifies either a pair or a cluster. Each
        line therefore produces only a few rows per table, however many lines are similar to it.
        """
        lines_per_split = self.cell_lines * max(
            2, 2 ** (self.cell_bits - self.shard_bits)
        )
        cell_splits = F.max("size") / (2 * self.cell_lines)
        shard_splits = F.sum("size") / (self.tables_per_deal * lines_per_split)
        split_counts = scratch.save(
            lines.select("coarse")
            .mapInArrow(self._cell_sizes, "table long, cell long, size long")
            .groupBy("table", "cell")
            .agg(F.sum("size").alias("size"))
            .groupBy(
                floor(col("table") / self.tables_per_deal).alias("deal"),
                (col("cell") % 2**self.shard_bits).alias("shard"),
            )
            .agg(ceil(greatest(cell_splits, shard_splits)).alias("pieces"))
            .where("pieces > 2")
        )
        passes = batched(range(self.deals), PERMUTATIONS_PER_PASS)
        results = [
            scratch.save(self._joined(lines, split_counts, groups)) for groups in passes
        ]
        return reduce(DataFrame.union, results).distinct()

    def _joined(
        self, lines: DataFrame, split_counts: DataFrame, deals: tuple[int, ...]
    ) -> DataFrame:
        """Self-join each shard, salting skewed shards into splits that are searched pairwise."""
        packed_rows = lines.select("number", "coarse", "sketch").mapInArrow(
            partial(self._bundles, deals=deals),
            "deal long, shard long, numbers array<long>, sketches binary, cells binary",
        )
        return (
            lookup_join(
                packed_rows, split_counts, ["deal", "shard"], ["numbers"], "left"
            )
            .fillna({"pieces": 1})
            .withColumn("own", pmod(xxhash64("numbers"), "pieces"))
            .withColumn("other", explode(sequence(lit(0), col("pieces") - 1)))
            .where("own <> other OR pieces = 1")
            .withColumns(
                {"low": least("own", "other"), "high": greatest("own", "other")}
            )
            .groupBy("deal", "shard", "low", "high")
            .applyInArrow(lambda shard: self._search(shard), "number long, key long")
        )

    def _cell_sizes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for table in range(self.tables):
                cells, sizes = np.unique(
                    self.cells(_coarse_fingerprints(batch), table), return_counts=True
                )
                tables = np.full(len(cells), table)
                yield pa.record_batch({"table": tables, "cell": cells, "size": sizes})

    def _tables_of(self, group: int) -> range:
        return range(group * self.tables_per_deal, (group + 1) * self.tables_per_deal)

    def _bundles(
        self, batches: Iterator[pa.RecordBatch], deals: tuple[int, ...]
    ) -> Iterator[pa.RecordBatch]:
        """Pack each batch's fingerprint views into one row per table group and shard.

        Each view carries one byte per table in the group, identifying its cell within the shard.
        """
        for batch in filter(len, batches):
            views, coarse = TextBuffer.of(batch["sketch"]), _coarse_fingerprints(batch)
            sketches = views.data.reshape(-1, SKETCH.itemsize)
            numbers = batch["number"].take(
                offsets_to_segment_ids(views.offsets // SKETCH.itemsize)
            )
            for group in deals:
                cells = np.column_stack(
                    [self.cells(coarse, table) for table in self._tables_of(group)]
                )
                shard_ids = cells[:, 0] % 2**self.shard_bits
                order = np.argsort(shard_ids, kind="stable")
                shards, sizes = np.unique(shard_ids, return_counts=True)
                offsets = sizes_to_offsets(sizes)
                local_cells = (cells >> self.shard_bits).astype(np.uint8)
                yield pa.record_batch(
                    {
                        "deal": np.full(len(shards), group),
                        "shard": shards,
                        "numbers": to_list_array(numbers.take(order), offsets),
                        "sketches": _split_at_offsets(sketches[order], offsets),
                        "cells": _split_at_offsets(local_cells[order], offsets),
                    }
                )

    def _search(self, shard: pa.Table) -> pa.Table:
        numbers = pc.list_flatten(shard["numbers"]).to_numpy()
        sketches = TextBuffer.of(shard["sketches"].combine_chunks()).data.view(SKETCH)
        cells = TextBuffer.of(shard["cells"].combine_chunks()).data.reshape(
            len(numbers), -1
        )
        results = []
        for table, cell_ids in zip(self._tables_of(shard["deal"][0].as_py()), cells.T):
            for cell_id in np.unique(cell_ids):
                indices = np.flatnonzero(cell_ids == cell_id)
                cell = Cell(self, numbers[indices], sketches.take(indices))
                cell.join_on_blocks(table)
                results.append(cell.keys())
        return pa.concat_tables(results)


class Cell:
    """An LSH bucket of lines sorted by length, with the pairs and clusters found so far."""

    def __init__(self, join: BlockJoin, numbers: np.ndarray, sketches: np.ndarray):
        order = np.lexsort([numbers, sketches["length"]])
        self._join = join
        self._numbers = numbers[order]
        self._sketches = sketches.take(order)
        self._words = self._sketches["fine"].T.copy()
        self._pairs = np.zeros((2, 0), np.int64)
        self._last_met = np.arange(len(order))
        # Each line's cluster label (the index of the cluster's first line) and cluster size.
        self._crowd = np.arange(len(order))
        self._crowd_size = np.ones(len(order), np.int64)

    def join_on_blocks(self, table: int) -> None:
        """Record all similar lines that match on one of the table's blocks.

        Sort keys hold the block value in the high bits and the line index in the low bits. A line's
        candidates therefore follow it, up to ``max_keys``: the key of its longest possible match.
        """
        lengths = self._sketches["length"]
        dtype = np.uint32 if len(lengths) <= 2 ** (32 - BLOCK_BITS) else np.uint64
        shift = 8 * dtype().itemsize - BLOCK_BITS
        indices = np.arange(len(lengths), dtype=dtype)
        min_lengths = lengths - edit_limit(lengths, self._join.min_similarity)
        max_indices = (min_lengths.searchsorted(lengths, side="right") - 1).astype(
            dtype
        )
        octets = [
            (word >> 8 * byte).astype(np.uint8)
            for word in self._words
            for byte in range(8)
        ]
        nibbles = [nibble for octet in octets for nibble in (octet & 15, octet >> 4)]
        for nibble_idx in _permutation(len(nibbles), table)[: 3 * BLOCKS].reshape(
            BLOCKS, 3
        ):
            high, middle, low = (nibbles[i] for i in nibble_idx)
            keys = np.sort(
                (high.astype(dtype) << 8 | (middle * 16 | low)) << shift | indices
            )
            blocks = keys >> shift
            order = (keys - (blocks << shift)).astype(np.intp)
            max_keys = blocks << shift | max_indices.take(order)
            first_word, second_word = (
                self._words[i] for i in np.delete(range(8), nibble_idx // 16)[:2]
            )
            for pairs in self._meetings(
                order, keys, max_keys, blocks, first_word.take(order)
            ):
                self._note(
                    pairs[:, self._may_be_close(*second_word.take(pairs), slack=6)]
                )

    def keys(self) -> pa.Table:
        """Return each matched line's ``number`` with a ``key`` identifying its pair or cluster."""
        hashes = mix64(self._numbers.view(np.uint64) + GOLDEN_GAMMA)
        members = np.flatnonzero(self._crowd_size > 1)
        pair_keys = hashes[self._pairs].sum(axis=0)
        keys = np.concatenate([pair_keys, pair_keys, hashes[self._crowd[members]]])
        numbers = self._numbers[np.append(self._pairs, members)]
        return pa.table({"number": numbers, "key": keys.view(np.int64)})

    def _meetings(
        self,
        order: np.ndarray,
        keys: np.ndarray,
        max_keys: np.ndarray,
        blocks: np.ndarray,
        word: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs within key range, prefiltered on one fingerprint ``word``."""
        pairs = []
        for step in range(1, _MAX_NEIGHBORS + 1):
            hits = np.flatnonzero(self._may_be_close(word[step:], word[:-step]))
            pairs.append(hits[keys[hits + step] <= max_keys[hits]] + [[0], [step]])
            if pairs[-1].shape[1] <= _SPARSE_CANDIDATE_RATIO * len(hits):
                break
        yield order[np.hstack(pairs)]

        # Few lines have candidates beyond the neighbor window. Members of a block's largest cluster
        # can skip probing, since probes from all other lines will find them.
        step += 1
        exceeds_window = np.append(keys[step:] <= max_keys[:-step], [False] * step)
        probes = np.flatnonzero(exceeds_window | np.roll(exceeds_window, step))
        rank = self._crowd_size[order[probes]] * len(order) + self._crowd[order[probes]]
        max_rank = np.zeros(2**BLOCK_BITS, np.int64)
        np.maximum.at(max_rank, blocks[probes], rank)
        probes = probes[rank < max_rank[blocks[probes]]]
        starts = max_keys.searchsorted(keys[probes])
        sizes = keys.searchsorted(max_keys[probes], side="right") - starts
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS_PER_BATCH)) + 1
        for batch in np.split(np.arange(len(probes)), boundaries):
            pairs = np.stack(
                [
                    np.repeat(probes[batch], sizes[batch]),
                    ranges(starts[batch], sizes[batch]),
                ]
            )
            yield order[pairs.compress(self._may_be_close(*word.take(pairs)), axis=1)]

    def _may_be_close(
        self, left: np.ndarray, right: np.ndarray, slack: int = 2
    ) -> np.ndarray:
        """Check 64-bit words against the scaled radius plus ``slack`` to prune most non-matches."""
        return (
            np.bitwise_count(left ^ right)
            <= self._join.radius * 64 // FINE.bits + slack
        )

    def _note(self, candidates: np.ndarray) -> None:
        """Record pairs that pass the sketch filters, and merge high-degree lines into clusters."""
        is_new = (self._last_met[candidates[0]] != candidates[1]) & np.not_equal(
            *self._crowd.take(candidates)
        )
        candidates = candidates.compress(is_new, axis=1)
        self._last_met[candidates[0]] = candidates[1]
        if not (
            is_close := self._join.are_close(*self._sketches.take(candidates))
        ).any():
            return
        num_lines = len(self._crowd)
        pairs = np.hstack([self._pairs, candidates[:, is_close]])
        pair_ids = np.sort(np.minimum(*pairs) * num_lines + np.maximum(*pairs))
        pairs = np.stack(
            np.divmod(pair_ids[np.diff(pair_ids, prepend=-1) > 0], num_lines)
        )
        degrees = np.bincount(pairs.ravel())[pairs] + self._crowd_size[pairs] - 1
        if (is_high_degree := np.maximum(*degrees) > LARGE_BUCKET_THRESHOLD).any():
            self._crowd = label_components(
                num_lines, *self._crowd[pairs[:, is_high_degree]]
            )[self._crowd]
            self._crowd_size = np.bincount(self._crowd)[self._crowd]
        self._pairs = pairs.compress(np.not_equal(*self._crowd.take(pairs)), axis=1)


def _coarse_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return TextBuffer.of(batch["coarse"]).data.reshape(-1, COARSE.bits // 8)


def _split_at_offsets(rows: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [rows[start:end].tobytes() for start, end in pairwise(offsets)]


def _permutation(size: int, table: int) -> np.ndarray:
    return np.argsort(
        mix64(GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64) + np.uint64(table))
    )
