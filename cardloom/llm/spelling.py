"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Each word's edits are probed against Bloom filters of the vocabulary. The few that pass are joined
to the vocabulary to remove false positives. The result is exact, and little more than the true
pairs is shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    zeroifnull,
)

from cardloom.llm.arrays import iter_slices
from cardloom.llm.frames import BATCH_BYTES, sanitize_text
from cardloom.llm.word_filters import ShardLayout, WordFilters
from cardloom.operators.graphs import resolve_roots
from cardloom.sources.scratch import ScratchSpace, materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MAX_BROADCAST_BYTES = 2**24


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased. Null text yields no words, and input rows are not deduplicated.
    """
    matches = regexp_extract_all(
        sanitize_text("text"), lit(f"{letters}{{{min_length},}}"), 0
    )
    word = col("word")
    is_ascii = octet_length(word) == length(word)
    lowercased = when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_spellings(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: float = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Aggregate ``word`` occurrences to one row per word meeting the length and count thresholds.

    ``n`` is the word's count and ``n_near`` is its number of neighbors at Levenshtein distance 1.
    ``form`` is the most frequent neighbor (lexicographically first on ties) if its count ``form_n``
    is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is found by following
    ``form`` links transitively. Null and empty words are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could loop"
        )
    with ScratchSpace(words.sparkSession) as scratch:
        counts = words.groupBy("word").agg(count("*").alias("n"))
        # Depending on the count blocks predicate pushdown, so length is checked only once per word.
        is_eligible = when(counts.n >= min_count, length("word")) >= max(min_length, 1)
        vocabulary = scratch.save(counts.where(is_eligible))
        symmetric_pairs = find_one_edit_pairs(
            vocabulary, scratch, max_broadcast_bytes
        ).selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        # Group size is bounded by a word's number of possible edits, so there is no risk of skew.
        neighbor_stats = symmetric_pairs.groupBy("word").agg(
            count("*").alias("n_near"),
            expr("min_by(other, struct(-other_n, other)) AS best"),
            F.max("other_n").alias("best_n"),
        )
        is_variant = col("best_n") >= dominance * col("n")
        forms = materialize(
            vocabulary.join(neighbor_stats, "word", "left").select(
                "word",
                when(is_variant, col("best")).alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                when(is_variant, col("best_n")).alias("form_n"),
            )
        )
    roots = resolve_roots(forms.selectExpr("word AS node", "form AS parent"))
    return forms.join(roots.selectExpr("node AS word", "root"), "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame,
    scratch: ScratchSpace,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each unordered (``word``, ``other``) pair at edit distance 1 once, with counts."""
    other_words = vocabulary.selectExpr("word AS other", "n AS other_n")
    return accepted_edits(vocabulary, scratch, max_broadcast_bytes).join(
        other_words, "other"
    )


def accepted_edits(
    vocabulary: DataFrame, scratch: ScratchSpace, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``word`` and ``n`` with each edit that passes the Bloom filters, as ``other``.

    Filters larger than ``max_broadcast_bytes`` are built, broadcast and probed in chunks.
    """
    layout = ShardLayout.of(vocabulary)
    blocks = range(layout.offsets[-1])
    chunk_size = max(max_broadcast_bytes // 8, 1)
    chunks = (blocks[start : start + chunk_size] for start in blocks[::chunk_size])
    results = [_probe_filters(vocabulary, layout, chunk, scratch) for chunk in chunks]
    return reduce(
        DataFrame.union,
        results or [vocabulary.selectExpr("word", "n", "word AS other")],
    )


def _probe_filters(
    vocabulary: DataFrame, layout: ShardLayout, chunk: range, scratch: ScratchSpace
) -> DataFrame:
    """Probe one chunk of filter blocks, saving accepted edits so the broadcast can be released."""
    min_length, max_length = layout.lengths_within(chunk)
    build_words = vocabulary.where(length("word").between(min_length, max_length))
    filters = vocabulary.sparkSession.sparkContext.broadcast(
        _build_filters(build_words, layout, chunk)
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in iter_slices(batch["word"], BATCH_BYTES):
                word_indices, edits = filters.value.accepted_edits(words)
                yield batch.take(word_indices).append_column(
                    "other", pa.array(edits, pa.string())
                )
                batch = batch.slice(len(words))

    probe_words = vocabulary.where(
        length("word").between(min_length, max_length + 1)
    ).select("word", "n")
    try:
        return scratch.save(
            probe_words.mapInArrow(probe, "word string, n bigint, other string")
        )
    finally:
        filters.unpersist()


def _build_filters(words: DataFrame, layout: ShardLayout, chunk: range) -> WordFilters:
    """Build Bloom filters on the executors, collecting only one row per block to the driver."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(layout.entries, iter_slices(batch["word"], BATCH_BYTES))

    block_bits = (
        words.select("word")
        .mapInArrow(hash_words, "block bigint, bits bigint")
        .where(col("block").between(chunk[0], chunk[-1]))
        .groupBy("block")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(len(chunk), np.int64)
    blocks[block_bits["block"].to_numpy() - chunk[0]] = block_bits["bits"].to_numpy()
    return WordFilters(layout, chunk[0], blocks.view(np.uint64))
