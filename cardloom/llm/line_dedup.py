"""Remove exact and near-duplicate lines across a corpus.

Normalized lines are first deduplicated exactly, keeping the first occurrence. The distinct lines are
then self-joined on blocks of their SimHash fingerprints. Only the resulting candidates are reloaded
and verified by edit similarity, and the first occurrence in each connected component is kept.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cardloom.llm import buckets
from cardloom.llm.arrays import (
    TextBuffer,
    iter_slices,
    list_offsets,
    offsets_to_segment_ids,
    ranges,
)
from cardloom.llm.edit_distance import edit_limit, is_within_edit_distance
from cardloom.llm.frames import (
    BATCH_BYTES,
    document_key,
    apply_in_batches,
    pack_rows,
    unpacked,
    sanitize_text,
)
from cardloom.llm.simhash import sketch_columns, sketch_lines
from cardloom.llm.simhash_join import CELL_LINES, BlockJoin
from cardloom.sources.scratch import ScratchSpace, materialize

BLOCK_BYTES = 2**22
_MEMBER_BYTES = "octet_length(content) + 8 * size(buckets)"
# For tiles with more lines than this, it is faster to prefilter pairs by fingerprint.
_SMALL_LINE_COUNT = 4

_SPACE = ord(" ")
_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Lowercase, collapse each run of anything but letters, marks and digits to a space, and trim."""
    # Regexes are slow when they match often, so handle ASCII punctuation and whitespace as bytes.
    non_ascii_separator = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
    texts = TextBuffer.of(
        pc.replace_substring_regex(pc.utf8_lower(lines), non_ascii_separator, " ")
    )
    data = np.frombuffer(
        texts.data.tobytes().translate(_PUNCTUATION_TO_SPACES), np.uint8
    )
    extra_spaces = np.flatnonzero((data[1:] == _SPACE) & (data[:-1] == _SPACE))
    buffers = texts.offsets - extra_spaces.searchsorted(texts.offsets), np.delete(
        data, extra_spaces
    )
    collapsed = pa.LargeStringArray.from_buffers(
        len(lines), *map(pa.py_buffer, buffers)
    )
    return pc.ascii_trim(collapsed, " ").cast(lines.type)


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.85,
    recall: float = BlockJoin.recall,
    block_items: int = buckets.BLOCK_ITEMS,
    cell_lines: int = CELL_LINES,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Text is split on ``\\n``. Two lines are linked if ``1 - edit_distance / longer_length`` is at
    least ``min_similarity`` after ``normalize_lines``. There are no false positives, and a pair
    exactly at the threshold is found with probability ``recall``. Each connected component keeps
    the original text of its first occurrence, ordered by ``doc_id`` (nulls first) and line number.
    Lines with no letters or digits are always kept. ``block_items`` and ``cell_lines`` control
    task size.

    Rows with the same ``doc_id`` and ``text`` are deduplicated to one row. Null text is treated as
    a single empty line. A document is kept even if all its lines are removed.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_lines, metrics = scratch.save_measured(_get_distinct_lines(docs))
        join = BlockJoin(metrics["row_count"], min_similarity, recall, cell_lines)
        candidates = scratch.save(join.candidates(distinct_lines, scratch))
        candidate_lines = _load_candidate_lines(
            docs, distinct_lines, candidates, scratch
        )
        find_links = partial(_find_spanning_links, join=join)
        duplicates = buckets.cluster_linked_items(
            candidate_lines, find_links, scratch, block_items
        ).where("item <> group")
        first_occurrences = materialize(
            distinct_lines.selectExpr("item.document.*", "item.line AS first")
            .unionByName(
                duplicates.selectExpr("item.document.*", "item.line AS later"), True
            )
            .groupBy("text_hash", "doc_id")
            .agg(
                array_except(collect_list("first"), collect_list("later")).alias(
                    "firsts"
                )
            )
            .selectExpr("struct(doc_id, text_hash) AS document", "firsts")
        )
    packed_docs = (
        pack_rows(docs, document=document_key(docs))
        .join(first_occurrences, "document", "left")
        .dropDuplicates(["document"])
        .withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
    )
    non_alnum_indices = transform(
        "lines", lambda line, index: when(~line.rlike(r"[\p{L}\p{N}]"), index)
    )
    retained_indices = array_union(
        coalesce("firsts", array()), array_compact(non_alnum_indices)
    )
    packed_docs = packed_docs.withColumn("staying", sort_array(retained_indices))
    return unpacked(
        packed_docs,
        text=array_join(transform("staying", lambda index: get("lines", index)), "\n"),
        n_lines=size("lines").cast("long"),
        n_removed=(size("lines") - size("staying")).cast("long"),
    )


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line's ID (``number``), fingerprints and first occurrence (``item``)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_keys = batch["document"]
            for texts in iter_slices(batch["text"], 2 * BATCH_BYTES):
                yield _fingerprint_lines(doc_keys[: len(texts)], texts)
                doc_keys = doc_keys[len(texts) :]

    texts = docs.select(
        document_key(docs).alias("document"), sanitize_text("text").alias("text")
    )
    key_type = texts.schema["document"].dataType.simpleString()
    output_schema = (
        f"document {key_type}, line int, digest binary, coarse binary, sketch binary"
    )
    return (
        texts.mapInArrow(fingerprint_batches, output_schema)
        .groupBy("digest")
        .agg(
            expr("min(struct(document, line)) AS item"),
            *(first(name).alias(name) for name in ("coarse", "sketch")),
        )
        .select(
            "item", "coarse", "sketch", monotonically_increasing_id().alias("number")
        )
    )


def _fingerprint_lines(doc_keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    lines_by_doc = pc.split_pattern(texts, "\n")
    offsets = list_offsets(lines_by_doc)
    lines = normalize_lines(lines_by_doc.flatten())
    has_words = np.asarray(pc.not_equal(lines, ""))
    lines = lines.filter(has_words)
    digests = map(
        xxhash.xxh3_128_digest, lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return pa.record_batch(
        {
            "document": doc_keys.take(offsets_to_segment_ids(offsets)[has_words]),
            "line": ranges(0, np.diff(offsets))[has_words].astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
            **sketch_columns(lines),
        }
    )


def _load_candidate_lines(
    docs: DataFrame,
    distinct_lines: DataFrame,
    candidates: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Reload the candidate near-duplicate lines from their source documents."""
    member_struct = struct("item", "home", "buckets")
    candidates_by_doc = scratch.save(
        buckets.find_shared_buckets(
            candidates.select("number", array("key").alias("keys"))
        )
        .join(distinct_lines, "number")
        .groupBy(col("item.document").alias("document"))
        .agg(collect_list(member_struct).alias("members"))
    )
    members_with_content = transform(
        "members",
        lambda member: member.withField("content", get("lines", member.item.line)),
    )
    return scratch.save(
        docs.select(document_key(docs).alias("document"), "text")
        .join(candidates_by_doc, "document")
        .dropDuplicates(["document"])
        .withColumn("lines", split(sanitize_text("text"), "\n"))
        .select(inline(members_with_content))
        .withColumn(
            "content", apply_in_batches(normalize_lines, col("content"), "string")
        )
        .withColumns({"copies": lit(1), "load": expr(_MEMBER_BYTES) / BLOCK_BYTES})
    )


def _find_spanning_links(
    tile: buckets.Tile, join: BlockJoin
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of a tile's similarity graph. Visited lines are not verified again."""
    lines = tile.contents.to_pylist()
    edit_limits = edit_limit(
        np.array(list(map(len, lines))), join.min_similarity
    ).tolist()
    sketches = (
        sketch_lines(tile.contents)[1] if len(lines) > _SMALL_LINE_COUNT else None
    )
    left = set(tile.left.tolist())
    right = set(tile.right.tolist())
    unvisited, links = left | right, []
    while unvisited:
        stack = [unvisited.pop()]
        while stack and unvisited:
            src = stack.pop()
            candidates = sorted(unvisited & (right if src in left else left))
            if sketches is not None:
                is_close_by_view = join.are_close(
                    sketches[src], sketches.take(candidates, axis=0)
                )
                candidates = compress(candidates, is_close_by_view.any(axis=1))
            for dst in candidates:
                if is_within_edit_distance(
                    lines[src], lines[dst], max(edit_limits[src], edit_limits[dst])
                ):
                    unvisited.remove(dst)
                    links.append((src, dst))
                    stack.append(dst)
    return tuple(np.array(links, int).reshape(-1, 2).T)
