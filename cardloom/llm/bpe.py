"""Byte-pair encoding and decoding with forced boundaries.

Two bytes that are never adjacent in any vocabulary token cannot be merged. Words are split at all
such pairs, the fragments are merged independently in vectorised passes, and the resulting tokens
are concatenated. The token ids match those the tokenizers library produces for the same file.
"""

import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cardloom.llm.arrays import (
    TextBuffer,
    iter_slices,
    list_offsets,
    to_list_array,
    sizes_to_offsets,
    ranges,
    to_struct_array,
)
from cardloom.llm.frames import apply_in_batches, sanitize_text
from cardloom.llm.pre_tokens import ByteLevelPreTokenizer
from cardloom.llm.vocabularies import (
    CODE_POINT_TO_BYTE,
    read_byte_level_bpe,
    token_bytes,
)

BATCH_BYTES = 2**23
SYMBOLS_PER_BATCH = 2**17
LONG_FRAGMENT_THRESHOLD = 128
_TOMBSTONE = -1


class _MergeTable:
    """Ranked BPE merge rules. The lowest rank is merged first, and ties go to the leftmost pair."""

    def __init__(self, ids: dict[str, int], merges: list):
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], "int64"
        )
        self._results = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )

    def apply(self, symbols: np.ndarray, boundaries: np.ndarray) -> None:
        """Apply merges to each fragment in place, marking consumed symbols with ``_TOMBSTONE``."""
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        is_long = sizes > LONG_FRAGMENT_THRESHOLD
        for start, size in zip(starts[is_long], sizes[is_long]):
            self._merge_by_heap(symbols[start : start + size])
        self._merge_in_step(
            symbols, ranges(starts[~is_long], sizes[~is_long]), sizes[~is_long]
        )

    def _merge_in_step(
        self, symbols: np.ndarray, positions: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply one merge per fragment in each vectorised pass until no merges remain."""
        sentinel_rank = len(self._results)
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            current = symbols[positions]
            ranks = self._pairs.get_indexer(current << 32 | np.roll(current, -1))
            ranks[ranks < 0] = sentinel_rank
            ranks[offsets[1:] - 1] = sentinel_rank
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < sentinel_rank
            left = best[has_merge] & (2**32 - 1)
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self._results[ranks[left]],
                _TOMBSTONE,
            )
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            sizes = sizes[has_merge] - 1

    def _merge_by_heap(self, fragment: np.ndarray) -> None:
        """Apply the same merges in O(n log n) to a fragment too long for one pass per merge."""
        symbols = [*fragment.tolist(), _TOMBSTONE]
        prev_pos = list(range(-1, len(fragment)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int) -> None:
            pair = symbols[left] << 32 | symbols[next_pos[left]]
            if pair in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), left, pair))

        for pos in range(len(fragment)):
            push_candidate(pos)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = int(self._results[rank]), _TOMBSTONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                if left:
                    push_candidate(prev_pos[left])
        fragment[:] = symbols[:-1]


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE file from the tokenizers library.

    No special tokens are added and nothing is truncated. Special tokens that appear in the text
    are encoded to their ids and are preserved when decoding.
    """

    def __init__(self, path: str | Path):
        spec = read_byte_level_bpe(path)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self._pre_tokenizer = ByteLevelPreTokenizer(spec)
        self._merges = _MergeTable(vocab, spec["model"]["merges"])

        alphabet = [
            chr(code) for code in sorted(CODE_POINT_TO_BYTE, key=CODE_POINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + suffix] for char in alphabet])

        self.can_join = np.zeros((256, 256), bool)
        raw_tokens = [token_bytes(token.removesuffix(suffix)) for token in vocab]
        for pair in {
            pair for raw_token in raw_tokens for pair in zip(raw_token, raw_token[1:])
        }:
            self.can_join[pair] = True

        # Without a decoder, the tokenizers library joins the vocabulary strings with spaces.
        to_bytes, self._separator = (
            (token_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        bytes_by_id = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column to token ids. Null or empty text produces an empty list."""
        return apply_in_batches(
            self.encode_texts, sanitize_text(text), "array<int>", BATCH_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Null lists count as empty."""
        return apply_in_batches(self.decode_lists, ids, "string", SYMBOLS_PER_BATCH)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            decoded = [
                self.decode_lists(batch)
                for batch in iter_slices(ids, SYMBOLS_PER_BATCH)
            ]
            return to_struct_array(ids=ids, decoded=pa.concat_arrays(decoded))

        return apply_in_batches(
            encode_and_decode,
            sanitize_text(text),
            "ids array<int>, decoded string",
            BATCH_BYTES,
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct word only once."""
        words, offsets = TextBuffer.of(texts).cut_before_spaces()
        dict_encoded = words.dictionary_encode()
        batches = map(
            self._encode_words, iter_slices(dict_encoded.dictionary, SYMBOLS_PER_BATCH)
        )
        ids_by_distinct_word = pa.chunked_array(
            batches, pa.list_(pa.int32())
        ).combine_chunks()
        ids_by_word = ids_by_distinct_word.take(dict_encoded.indices)
        return to_list_array(ids_by_word.flatten(), list_offsets(ids_by_word)[offsets])

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        valid_tokens = to_list_array(
            tokens.drop_null(),
            sizes_to_offsets(tokens.is_valid())[list_offsets(id_lists)],
        )
        joined = pc.binary_join(valid_tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pre_tokens, word_offsets, special_ids = self._pre_tokenizer.split(words)
        buffer = TextBuffer.of(pa.array(pre_tokens, pa.large_string()))
        data, offsets = buffer.data, buffer.offsets
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.can_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        self._merges.apply(symbols, np.flatnonzero(is_boundary))
        keep_mask = symbols != _TOMBSTONE
        return to_list_array(
            symbols[keep_mask].astype(np.int32),
            sizes_to_offsets(keep_mask)[offsets[word_offsets]],
        )
