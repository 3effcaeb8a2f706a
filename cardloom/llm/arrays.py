"""Vectorised NumPy and Arrow helpers for processing batches of text."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup table of bytes that can end a UTF-8 whitespace character, the highest of which is U+3000.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(values: pa.Array, batch_size: int) -> Iterator[pa.Array]:
    """Yield slices of about ``batch_size`` text bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    batch_ids = (
        sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // batch_size
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(values)]
    ):
        yield values.slice(start, end - start)


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the code points of the concatenated texts as unsigned 32-bit integers."""
    return np.frombuffer(
        str(TextBuffer.of(texts).data, "utf-8").encode("utf-32-le"), "<u4"
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Results are indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        combined = combined * GOLDEN_GAMMA + hashes[shift : shift + num_windows]
    return mix64(combined)


@dataclass(frozen=True)
class WordSpans:
    """Word byte spans and hashes for a batch. The words of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """Contiguous buffer of UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Create a zero-copy view of an Arrow array's bytes. The array must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def words(self) -> WordSpans:
        """Split the texts on ASCII whitespace and hash each word."""
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(
            starts, ends, self._hashes(starts, ends), starts.searchsorted(self.offsets)
        )

    def cut_before_spaces(self) -> tuple[pa.Array, np.ndarray]:
        """Split before spaces known to follow a word. Return the pieces and per-text offsets."""
        spaces = np.flatnonzero(self.data[1:] == 0x20) + 1
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[spaces[~_IS_WHITESPACE_LAST_BYTE[self.data[spaces - 1]]]] = True
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return pieces, boundaries.searchsorted(self.offsets)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = ends - starts
        read_counts = (lengths + 7) >> 3
        read_offsets = 8 * ranges(0, read_counts)
        excess_bytes = np.maximum(
            read_offsets + 8 - np.repeat(lengths, read_counts), 0
        ).view(np.uint64)
        values = (
            uint64_view[np.repeat(starts, read_counts) + read_offsets]
            << 8 * excess_bytes
        )
        sums = segment_sums(
            mix64(values + GOLDEN_GAMMA * read_offsets.view(np.uint64)),
            sizes_to_offsets(read_counts),
        )
        return mix64(sums + lengths.view(np.uint64))
