"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

Documents with identical n-gram sets are deduplicated first. The rest are shuffled on their signature
band hashes, and candidate pairs are verified on their full sets. There are no false positives, and a
pair exactly at the threshold is found with the recall that the banding was chosen for.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, monotonically_increasing_id, size

from cardloom.llm import buckets
from cardloom.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    list_offsets,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
    mix64,
    rolling_hashes,
)
from cardloom.llm.frames import (
    document_key,
    apply_in_batches,
    pack_rows,
    unpacked,
    sanitize_text,
)
from cardloom.operators.joins import lookup_join
from cardloom.operators.narrowing import bloom_filter_by_keys
from cardloom.sources.scratch import ScratchSpace, materialize

BLOCK_NGRAMS = 2**19
_CELLS_PER_BATCH = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose Jaccard similarity is at least ``threshold``.

    Each n-gram has ``ngram`` lowercased words. A shorter text has a single n-gram of all its words,
    so texts without words are duplicates of each other. ``recall`` is the minimum probability of
    finding a link, and ``max_hashes`` limits the number of hash functions used to achieve it.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The ``(bands, rows)`` that meets ``recall`` with the most rows, minimizing false candidates."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def ngram_sets(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct 64-bit hashes of each text's n-grams."""
        words = TextBuffer.of(pc.utf8_lower(texts)).words()
        pad_counts = np.maximum(self.ngram - np.diff(words.offsets), 0)
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_counts), 0)
        ngram_hashes = rolling_hashes(padded, self.ngram).view(np.int64)
        sets = []
        for start, end in pairwise(
            (words.offsets + sizes_to_offsets(pad_counts)).tolist()
        ):
            sorted_hashes = np.sort(ngram_hashes[start : end - self.ngram + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        return to_list_array(
            np.concatenate(sets), sizes_to_offsets(list(map(len, sets)))
        )

    def signature(self, text: Column | str) -> Column:
        """Return a struct column with the n-gram set's ``digest`` and its LSH band ``keys``."""
        return apply_in_batches(
            self._signatures, sanitize_text(text), "digest binary, keys array<bigint>"
        )

    def _signatures(self, texts: pa.Array) -> pa.Array:
        sets = self.ngram_sets(texts)
        ngrams = sets.flatten().to_numpy()
        offsets = list_offsets(sets)
        digests = [
            xxhash.xxh3_128_digest(ngrams[start:end])
            for start, end in pairwise(offsets)
        ]
        num_bands, rows_per_band = self.banding
        seeds = mix64(
            GOLDEN_GAMMA * np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
        )
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        values = ngrams.astype(np.uint32) | 1
        keys = np.tile(seeds[:num_bands], (len(texts), 1))
        for hash_index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes = np.minimum.reduceat(values * multiplier, offsets[:-1])
            keys[:, hash_index // rows_per_band] = mix64(
                keys[:, hash_index // rows_per_band] + min_hashes
            )
        keys_by_text = to_list_array(
            keys.view(np.int64).ravel(), num_bands * np.arange(len(texts) + 1)
        )
        return to_struct_array(digest=pa.array(digests, pa.binary()), keys=keys_by_text)

    def links(self, tile: buckets.Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's pairs that meet the threshold, counting intersections by matrix product."""
        offsets = list_offsets(tile.contents)
        sizes = np.diff(offsets)
        ngrams = tile.contents.flatten().to_numpy()
        order = np.argsort(ngrams, kind="stable")
        is_duplicate = np.append(False, np.diff(ngrams[order]) == 0)
        is_shared = is_duplicate | np.roll(is_duplicate, -1)
        set_ids = offsets_to_segment_ids(offsets)[order[is_shared]]
        columns = np.cumsum(~is_duplicate[is_shared]) - 1

        intersection_sizes = np.zeros((len(tile.left), len(tile.right)))
        num_columns = columns.max(initial=-1) + 1
        batch_width = math.ceil(_CELLS_PER_BATCH / len(sizes))
        for start in range(0, num_columns, batch_width):
            batch = slice(*columns.searchsorted([start, start + batch_width]))
            incidence = np.zeros(
                (len(sizes), min(batch_width, num_columns - start)), np.float32
            )
            incidence[set_ids[batch], columns[batch] - start] = 1
            intersection_sizes += incidence[tile.left] @ incidence[tile.right].T
        union_sizes = sizes[tile.left, None] + sizes[tile.right] - intersection_sizes
        is_linked = intersection_sizes / union_sizes >= self.threshold
        if tile.left[0] == tile.right[0]:
            is_linked = np.triu(is_linked, 1)
        left_indices, right_indices = np.nonzero(is_linked)
        return tile.left[left_indices], tile.right[right_indices]


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_items: int = buckets.BLOCK_ITEMS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for each document.

    ``n_links`` counts the other documents that meet the threshold, and ``n_copies`` counts those
    with an identical n-gram set. ``class_id`` is the lowest ``doc_id`` (nulls first) in the
    connected component. Rows with the same ``doc_id`` and ``text`` count as one document.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.save(
            _compute_signatures(docs, config).dropDuplicates(["document"])
        )
        distinct_sets = _deduplicate_ngram_sets(signatures, scratch)
        candidate_sets = _load_candidate_sets(docs, distinct_sets, config, scratch)
        link_counts = buckets.count_links(
            candidate_sets, config.links, scratch, block_items
        )
        sizes = distinct_sets.selectExpr("digest", "copies AS size")
        set_stats = distinct_sets.drop("keys").join(link_counts, "item", "left")
        return materialize(
            lookup_join(
                signatures, set_stats, ["digest"], ["document"], sizes=sizes
            ).selectExpr(
                "document.doc_id",
                "coalesce(group, item).doc_id AS class_id",
                "copies - 1 + zeroifnull(links) AS n_links",
                "copies - 1 AS n_copies",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_items: int = buckets.BLOCK_ITEMS,
) -> DataFrame:
    """Keep one row per ``jaccard_join`` connected component, choosing the lowest ``doc_id``."""
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_sets = _deduplicate_ngram_sets(
            _compute_signatures(docs, config), scratch
        )
        candidate_sets = _load_candidate_sets(docs, distinct_sets, config, scratch)
        clusters = buckets.cluster_linked_items(
            candidate_sets, config.links, scratch, block_items
        )
        duplicates = clusters.where("item <> group")
        representatives = materialize(
            distinct_sets.select("item").join(duplicates, "item", "anti")
        )
    retained_docs = pack_rows(docs, item=document_key(docs)).join(
        representatives, "item", "semi"
    )
    return unpacked(retained_docs.dropDuplicates(["item"]))


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    signature = config.signature("text").alias("signature")
    signatures = docs.select(document_key(docs).alias("document"), signature)
    return signatures.select("document", "signature.*")


def _deduplicate_ngram_sets(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one numbered row per distinct n-gram set, with its lowest document key as ``item``."""
    distinct_sets = signatures.groupBy("digest").agg(
        F.min("document").alias("item"),
        count("*").alias("copies"),
        first("keys").alias("keys"),
    )
    return scratch.save(
        distinct_sets.withColumn("number", monotonically_increasing_id())
    )


def _load_candidate_sets(
    docs: DataFrame,
    distinct_sets: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Reload the full sets that share an LSH bucket. A Bloom filter avoids shuffling most other texts."""
    candidates, metrics = scratch.save_measured(
        buckets.find_shared_buckets(distinct_sets).join(
            distinct_sets.select("number", "item", "copies"), "number"
        )
    )
    texts = docs.select(
        document_key(docs).alias("item"), sanitize_text("text").alias("text")
    )
    ngrams = apply_in_batches(config.ngram_sets, col("text"), "array<bigint>")
    return scratch.save(
        bloom_filter_by_keys(texts, candidates, ["item.doc_id"], metrics["row_count"])
        .join(candidates.hint("merge"), "item")
        .dropDuplicates(["item"])
        .select("item", "copies", "home", "buckets", ngrams.alias("content"))
        .withColumn("load", size("content") / BLOCK_NGRAMS)
    )
