"""Line-level SimHash fingerprints whose Hamming distance tracks normalized edit distance.

Each bit is a weighted vote over all features of a line (Charikar, 2002). Raw counts would make all
long lines in a language look similar. Instead, positions are mapped onto the unit circle, and a
feature's weight is the sum of the unit vectors at its positions. Evenly distributed features cancel
out, and the remainder encodes where characters occur. Insertions only rotate the vectors slightly.

This *positional* view cancels out entirely for repetitive lines, so they use an *order* view: how
much more often one character occurs shortly before another than shortly after it. The difference is
near zero for ordinary text but accumulates with repetition. Borderline lines get both views.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import GOLDEN_GAMMA, code_points, sizes_to_offsets, mix64

_SECTOR_BITS = 6
_DIRECTIONS = np.exp(
    2j * np.pi * np.arange(2**_SECTOR_BITS) / 2**_SECTOR_BITS
).astype(np.complex64)
# Upper bound on the energy (squared L2 norm) of ordinary text; randomly placed features score 1.
_MAX_ENERGY = 1.2
# Thresholds on the ratio of order energy to positional energy that select a line's views.
_BY_ORDER_ABOVE, _BY_PLACE_BELOW = 1.3, 8
# At these gaps, spelling barely correlates characters, and most pairs survive an insertion.
# Evenly spaced gaps would count each pair along with its reverse for certain repeat periods.
_ORDER_GAPS = (5, 6, 7, 9)
# Common words repeat in any long text, adding 1 to its order energy per this many characters.
_LETTERS_PER_ENERGY = 6000
# Extra positions on the circle beyond the line length, so short lines do not cancel out.
_GAP = 6
# Odd multipliers that mix 32-bit integers well.
_HASH_MULTIPLIERS = np.uint32([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35])
_LINES_PER_BATCH = 256


@dataclass(frozen=True)
class Fingerprint:
    """A SimHash of width ``bits`` over features hashed into ``2 ** bin_bits`` bins.

    Attributes:
        common_share: Approximate fraction of a line's features at which a bin is down-weighted.
        damage: Rate at which the cosine similarity of two lines' weights drops with the fraction
            of edited characters, for the worst-case edit type.
        spread: Standard deviation of the fraction of matching bits among such pairs.
    """

    bits: int
    bin_bits: int
    common_share: float
    damage: float
    spread: float

    def agreement(self, similarity: float) -> float:
        """Return the expected fraction of matching bits for two lines with this edit similarity."""
        return 1 - math.acos(max(1 - self.damage * (1 - similarity), 0)) / math.pi

    def tally(
        self, features: np.ndarray, line_ids: np.ndarray, directions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the direction vector sums and feature counts, each indexed by (line, bin)."""
        num_bins = 2**self.bin_bits
        slots = line_ids * num_bins + (
            (features ^ features >> 15) * _HASH_MULTIPLIERS[0] >> 32 - self.bin_bits
        )
        sums = np.zeros((line_ids[-1] + 1) * num_bins, np.complex64)
        # An array serialized to a task has a copy of its dtype, which misses NumPy's fast path.
        np.add.at(sums, slots, directions.view(np.complex64))
        return sums.reshape(-1, num_bins), np.bincount(
            slots, minlength=len(sums)
        ).reshape(-1, num_bins)

    def weigh(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return weights indexed by (line, axis, bin). A line's *energy* is its sum of squares."""
        counts = counts.astype(np.float32)
        damping = 1 / (counts + self.common_share * counts.sum(axis=1, keepdims=True))
        scale = np.sqrt(damping / np.vecdot(counts, damping)[:, None])
        return np.stack([sums.real * scale, sums.imag * scale], axis=1)

    def vote(self, weights: np.ndarray) -> np.ndarray:
        """Compute each line's packed fingerprint by random projection of its weights."""
        # Integer-valued sums are order-independent, so no bit depends on other lines in the batch.
        quantized = np.rint(2**14 * weights).reshape(len(weights), -1)
        return np.packbits(quantized @ self._ballots > 0, axis=1)

    @cached_property
    def _ballots(self) -> np.ndarray:
        hashes = mix64(
            GOLDEN_GAMMA * np.arange(2 * self.bits << self.bin_bits, dtype=np.uint64)
        )
        return np.float32([-1, 1])[hashes & 1].reshape(-1, self.bits)


# Character unigrams: most robust to typos, but not very selective.
COARSE = Fingerprint(bits=128, bin_bits=6, common_share=0.05, damage=1.6, spread=0.055)
# Character pairs that are one or two positions apart (bigrams and skip-grams).
FINE = Fingerprint(bits=512, bin_bits=8, common_share=0.01, damage=2.25, spread=0.025)

# One edit flips at most this many bits of ``parity``, which holds hashed bigram counts modulo 2.
FLIPS_PER_EDIT = 4
SKETCH = np.dtype(
    [("fine", "<u8", FINE.bits // 64), ("parity", "<u8"), ("length", "<i8")]
)


def sketch_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``COARSE`` fingerprint bytes and ``SKETCH`` records, indexed by (line, view).

    View 0 is positional and view 1 is order-based. If only one applies, it fills both slots.
    """
    coarse = np.empty((len(lines), 2, COARSE.bits // 8), "u1")
    sketches = np.empty((len(lines), 2), SKETCH)
    sketches["length"].T[:] = pc.utf8_length(lines)
    padded = pc.binary_replace_slice(lines, 0, 0, "  ")
    for start in range(0, len(lines), _LINES_PER_BATCH):
        batch = slice(start, start + _LINES_PER_BATCH)
        parts = _compute_fingerprints(
            code_points(padded[batch]), sketches["length"][batch, 0] + 2
        )
        coarse[batch], sketches["fine"][batch], sketches["parity"][batch] = parts
    return coarse, sketches


def sketch_columns(lines: pa.Array) -> dict[str, pa.Array]:
    """Build binary ``coarse`` and ``sketch`` columns, concatenating each line's distinct views."""
    coarse, sketches = sketch_lines(lines)
    is_distinct = np.column_stack(
        [np.ones(len(lines), bool), sketches[:, 0] != sketches[:, 1]]
    )
    offsets = sizes_to_offsets(is_distinct.sum(axis=1))

    def to_binary(views: np.ndarray, width: int) -> pa.Array:
        buffers = (
            None,
            pa.py_buffer(offsets * width),
            pa.py_buffer(views[is_distinct].tobytes()),
        )
        return pa.Array.from_buffers(pa.large_binary(), len(lines), buffers).cast(
            pa.binary()
        )

    return {
        "coarse": to_binary(coarse, COARSE.bits // 8),
        "sketch": to_binary(sketches, SKETCH.itemsize),
    }


def _compute_fingerprints(
    chars: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    line_ids = np.repeat(np.arange(len(sizes)), sizes)
    directions = _position_angles(sizes)
    (bigram_sums, bigram_counts), (skipgram_sums, skipgram_counts) = (
        FINE.tally(
            chars * _HASH_MULTIPLIERS[gap] + np.roll(chars, -gap), line_ids, directions
        )
        for gap in (1, 2)
    )
    pair_weights = FINE.weigh(
        bigram_sums + skipgram_sums, bigram_counts + skipgram_counts
    )
    unigram_weights = COARSE.weigh(*COARSE.tally(chars, line_ids, directions))
    order_weights = _order_weights(chars, line_ids)

    repetition = np.maximum(
        _energy(order_weights) / (1 + sizes / _LETTERS_PER_ENERGY), 1
    )
    energy_ratio = repetition / np.clip(_energy(pair_weights), 1e-9, 1)
    repetitive = np.flatnonzero(energy_ratio > _BY_ORDER_ABOVE)
    is_order_only = energy_ratio[repetitive] > _BY_PLACE_BELOW

    def build_views(config: Fingerprint, position_weights: np.ndarray) -> np.ndarray:
        views = config.vote(_limit_energy(position_weights))[:, None].repeat(2, axis=1)
        if len(repetitive):
            folded = (
                order_weights[repetitive]
                .reshape(len(repetitive), 2, 2**config.bin_bits, -1)
                .sum(axis=3)
            )
            views[repetitive, 1] = order_view = config.vote(folded)
            views[repetitive[is_order_only], 0] = order_view[is_order_only]
        return views

    parity = np.packbits(
        bigram_counts.reshape(len(sizes), -1, 64).sum(axis=1) & 1, axis=1
    )
    return (
        build_views(COARSE, unigram_weights),
        build_views(FINE, pair_weights).view("<u8"),
        parity.view("<u8"),
    )


def _energy(weights: np.ndarray) -> np.ndarray:
    return np.vecdot(weights, weights).sum(axis=1)


def _order_weights(chars: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
    """Weight character pairs by their count minus their reverse's, shaped like ``FINE.weigh``.

    A pair hashes to the difference of its character hashes, so reversing it negates the hash.
    """
    bits = FINE.bin_bits + 2
    num_lines = line_ids[-1] + 1
    mixed = chars * _HASH_MULTIPLIERS[1]
    hashes = ((mixed ^ mixed >> 15) * _HASH_MULTIPLIERS[2] >> 32 - bits).astype(
        np.int32
    )
    line_offsets = line_ids.astype(np.int32) << bits
    slots = []
    for gap in _ORDER_GAPS:
        is_same_line = line_offsets[gap:] == line_offsets[:-gap]
        slots.append(
            line_offsets[gap:]
            | (hashes[gap:] - hashes[:-gap]) * is_same_line & 2**bits - 1
        )
    counts = np.bincount(np.concatenate(slots), minlength=num_lines << bits)
    counts = counts.astype(np.float32).reshape(num_lines, -1)
    forward = counts[:, 1 : 2 ** (bits - 1) + 1]
    backward = counts[:, : 2 ** (bits - 1) - 1 : -1]
    totals = forward + backward
    damping = 1 / (totals + FINE.common_share * totals.sum(axis=1, keepdims=True) + 1)
    scale = np.sqrt(damping / (np.vecdot(totals, damping)[:, None] + 1e-9))
    return ((forward - backward) * scale).reshape(num_lines, 2, -1)


def _limit_energy(weights: np.ndarray) -> np.ndarray:
    """Scale down, in place, the principal axes that have excess energy.

    When a line switches language, its weights align along one axis, as do those of any other line
    with a similar switch. That axis carries little information about the line.
    """
    outliers = np.flatnonzero(_energy(weights) > _MAX_ENERGY)
    energies, axes = np.linalg.eigh(weights[outliers] @ weights[outliers].mT)
    excess = np.maximum(2 * energies / _MAX_ENERGY, 1)
    weights[outliers] = (axes / excess[:, None] ** 0.75) @ axes.mT @ weights[outliers]
    return weights


def _position_angles(sizes: np.ndarray) -> np.ndarray:
    """Map each position to a unit vector relative to its line's center. A full turn is 2 ** 32."""
    steps = 2**32 // (sizes + _GAP)
    half_spans = steps * sizes // 2
    angles = np.repeat(steps.astype(np.uint32), sizes)
    resets = half_spans + np.append(0, (steps * sizes - half_spans)[:-1])
    angles[sizes_to_offsets(sizes)[:-1]] -= resets.astype(np.uint32)
    return _DIRECTIONS.take(np.cumsum(angles, dtype=np.uint32) >> 32 - _SECTOR_BITS)
