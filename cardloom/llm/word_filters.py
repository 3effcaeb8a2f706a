"""Blocked Bloom filters over a vocabulary, one per word length, for finding candidate edits.

Each word sets all its bits in one 64-bit block, so a probe is a single read (Putze, Sanders and
Singler, 2007). Words use a polynomial hash, so the hash of each edit is derived from the word's
hash in constant time, and only edits that pass a filter are materialized as strings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    expr,
    length,
    posexplode,
    sort_array,
    split,
)

from cardloom.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    list_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    mix64,
    segment_sums,
)

# Longer words have more edits to probe, so they get more bits for a lower false positive rate.
BITS_PER_LETTER = 4
BITS_SET_PER_KEY = 8

_INVERSE_BASE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_PROBES_PER_BATCH = 2**16
_LETTER_BITS = 21


class HashedWords:
    """Words flattened to code points, with the polynomial terms to hash them and their edits."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = sizes_to_offsets(self.lengths)
        self.letters = code_points(words).astype(np.int64)
        self.owners, self.places = offsets_to_segment_ids(self.offsets), ranges(
            0, self.lengths
        )
        self.weights = np.cumprod(np.full(self.lengths.max(initial=0), GOLDEN_GAMMA))[
            self.places
        ]
        self._terms = self.letters.view(np.uint64) * self.weights
        self.hashes = segment_sums(self._terms, self.offsets)

    def without_each_letter(self) -> np.ndarray:
        """Return the hash of every single-letter deletion, shifting the later letters left."""
        prefix_sums = np.cumsum(self._terms)
        suffix_sums = prefix_sums[self.offsets[self.owners + 1] - 1] - prefix_sums
        return (
            self.hashes[self.owners]
            - self._terms
            - suffix_sums
            + suffix_sums * _INVERSE_BASE
        )


@dataclass(frozen=True)
class ShardLayout:
    """The alphabet of each word length's filter and its offset in one contiguous block array.

    ``alphabets`` is sorted. Each entry packs a shard index (high bits) and a code point (low bits).
    """

    lengths: np.ndarray
    offsets: np.ndarray
    alphabets: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Self:
        """Compute the layout for a ``word`` column. It has under sqrt(2 * total letters) shards."""
        per_letter = vocabulary.select(
            length("word").alias("length"),
            posexplode(array_distinct(split("word", ""))).alias("place", "letter"),
        )
        shards = per_letter.groupBy("length").agg(
            expr(
                f"ceil(count_if(place = 0) * length * {BITS_PER_LETTER} / 64) AS blocks"
            ),
            sort_array(collect_set(F.ascii("letter"))).alias("letters"),
        )
        lengths, block_counts, letters = shards.toArrow().sort_by("length").columns
        alphabets = offsets_to_segment_ids(
            list_offsets(letters)
        ) << _LETTER_BITS | pc.list_flatten(letters)
        return cls(
            lengths.to_numpy(), sizes_to_offsets(block_counts.to_numpy()), alphabets
        )

    def lengths_within(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word lengths whose filters overlap ``blocks``."""
        shards = self.offsets.searchsorted([blocks[0], blocks[-1]], side="right") - 1
        return tuple(self.lengths[shards].tolist())

    def entries(self, words: pa.Array) -> pa.RecordBatch:
        """Return each word's ``block`` index and the mask of ``bits`` it sets in that block."""
        hashed = HashedWords(words)
        blocks, bit_hashes = self.locate(
            self.lengths.searchsorted(hashed.lengths), hashed.hashes
        )
        bits = np.bitwise_or.reduce(
            [1 << (bit_hashes >> 6 * i & 63) for i in range(BITS_SET_PER_KEY)]
        )
        return pa.record_batch({"block": blocks, "bits": bits.view(np.int64)})

    def locate(
        self, shards: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each hash to a block in its shard and a secondary hash that selects its bits."""
        mixed = mix64(hashes)
        sizes = np.diff(self.offsets).view(np.uint64)
        return (
            self.offsets[shards] + (mixed % sizes[shards]).view(np.int64),
            mixed * GOLDEN_GAMMA >> 16,
        )


@dataclass(frozen=True)
class WordFilters:
    """A slice of filter ``blocks`` starting at ``first``. Edits hashing outside it are rejected."""

    shards: ShardLayout
    first: int
    blocks: np.ndarray

    def accepted_edits(self, words: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Return indices into ``words``, each paired with an edit that may be in the vocabulary.

        A pair of similar vocabulary words only needs to be found from one side, so letters are
        deleted or replaced by higher code points, but never inserted. In a run of repeated
        letters, only the first is deleted.
        """
        hashed = HashedWords(words)
        word_list = words.to_pylist()
        word_ids, edits = [], []
        for indices, replacements in (
            self._deletions(hashed),
            *self._replacements(hashed),
        ):
            word_ids += (edited_ids := hashed.owners[indices].tolist())
            for word_id, pos, letter in zip(
                edited_ids, hashed.places[indices].tolist(), replacements
            ):
                edits.append(
                    word_list[word_id][:pos] + letter + word_list[word_id][pos + 1 :]
                )
        return np.array(word_ids, np.int64), edits

    def _deletions(self, words: HashedWords) -> tuple[np.ndarray, list[str]]:
        new_lengths = words.lengths[words.owners] - 1
        is_run_start = (words.places == 0) | (
            words.letters != np.roll(words.letters, 1)
        )
        indices = np.flatnonzero(
            is_run_start & np.isin(new_lengths, self.shards.lengths)
        )
        shards = self.shards.lengths.searchsorted(new_lengths[indices])
        indices = indices[self._accepted(shards, words.without_each_letter()[indices])]
        return indices, [""] * len(indices)

    def _replacements(
        self, words: HashedWords
    ) -> Iterator[tuple[np.ndarray, Iterator[str]]]:
        alphabets = self.shards.alphabets
        shards = self.shards.lengths.searchsorted(words.lengths)[words.owners]
        starts = alphabets.searchsorted(
            shards << _LETTER_BITS | words.letters, side="right"
        )
        probe_counts = alphabets.searchsorted(shards + 1 << _LETTER_BITS) - starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(probe_counts) // _PROBES_PER_BATCH)) + 1
        )
        for batch in np.split(np.arange(len(probe_counts)), split_points):
            indices = np.repeat(batch, probe_counts[batch])
            new_letters = (
                alphabets[ranges(starts[batch], probe_counts[batch])]
                & 2**_LETTER_BITS - 1
            )
            hash_deltas = (new_letters - words.letters[indices]).view(
                np.uint64
            ) * words.weights[indices]
            accepted = self._accepted(
                shards[indices], words.hashes[words.owners[indices]] + hash_deltas
            )
            yield indices[accepted], map(chr, new_letters[accepted].tolist())

    def _accepted(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes whose filter bits are all set."""
        blocks, bit_hashes = self.shards.locate(shards, hashes)
        candidates = np.flatnonzero(
            (blocks >= self.first) & (blocks < self.first + len(self.blocks))
        )
        for i in range(BITS_SET_PER_KEY):
            bits = self.blocks[blocks[candidates] - self.first] >> (
                bit_hashes[candidates] >> 6 * i & 63
            )
            candidates = candidates.compress(bits & 1 > 0)
        return candidates
