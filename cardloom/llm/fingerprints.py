"""Document fingerprints based on content-defined chunking.

A gear hash of the last few bytes determines chunk boundaries (Xia et al., "FastCDC", 2016).
Boundaries depend on content rather than position, so an insertion changes only nearby chunks.
A fingerprint is the set of a text's chunk hashes. Comparing two fingerprints measures how much of
one text is contained in the other without reading either text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    transform,
    try_divide,
)

from cardloom.llm.arrays import GOLDEN_GAMMA, TextBuffer, mix64
from cardloom.llm.frames import apply_in_batches, sanitize_text

WINDOW_BYTES = 16
LENGTH_MASK = 2**16 - 1
_DIGEST_MASK = 2**63 - 1 - LENGTH_MASK
GEAR_TABLE = mix64(GOLDEN_GAMMA * np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. The target size, ``usual``, is a power of two.

    Chunking is normalised: the base boundary probability of ``1 / usual`` is divided by
    ``2**level`` while a chunk is below the target size, and multiplied by it afterwards.
    """

    shortest: int = 16
    usual: int = 64
    longest: int = 512
    level: int = 1

    def __post_init__(self):
        if (
            not WINDOW_BYTES
            <= self.shortest
            <= self.usual
            <= self.longest
            <= LENGTH_MASK
        ):
            raise ValueError(
                f"chunk lengths must rise from {WINDOW_BYTES} to {LENGTH_MASK}"
            )
        if not 2**self.level < self.usual <= 2 ** (WINDOW_BYTES - self.level):
            raise ValueError(
                "the usual length leaves no room for that level of normalisation"
            )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct chunk hashes of each text."""
        buffer = TextBuffer.of(texts)
        data = buffer.data.tobytes()
        hashes = _gear_hashes(buffer.data)
        base_threshold = 2**WINDOW_BYTES // self.usual
        strict_matches = (hashes < base_threshold >> self.level).tobytes()
        loose_matches = (hashes < base_threshold << self.level).tobytes()
        chunk_sets = (
            {
                xxhash.xxh3_64_intdigest(data[start:end]) & _DIGEST_MASK | end - start
                for start, end in self._chunks(strict_matches, loose_matches, *span)
            }
            for span in pairwise(buffer.offsets.tolist())
        )
        return pa.array([sorted(chunks) for chunks in chunk_sets], pa.list_(pa.int64()))

    def _chunks(
        self, strict_matches: bytes, loose_matches: bytes, start: int, end: int
    ) -> Iterator[tuple]:
        # The minimum chunk size covers the hash window, so no boundary depends on the previous text.
        while start < end:
            target = start + self.usual - 1
            limit = start + self.longest
            boundary = strict_matches.find(1, start + self.shortest - 1, target) + 1
            boundary = min(
                boundary or loose_matches.find(1, target, limit) + 1 or limit, end
            )
            yield start, boundary
            start = boundary


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR_TABLE[byte]`` at every byte by doubling the window."""
    hashes, width = GEAR_TABLE.take(data), 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def fingerprint(
    text: Column | str, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return sorted, distinct chunk hashes, each a long packing a 47-bit digest and 16-bit length.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint.
    """
    return apply_in_batches(chunking.fingerprints, sanitize_text(text), "array<bigint>")


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of ``query`` bytes in chunks that also occur in ``reference``.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return coalesce(ratio, (query == reference).cast("double"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Format a fingerprint as a string of sixteen hexadecimal digits per chunk."""
    return lower(
        array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")
    )


def _sum_chunk_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK)
    )
