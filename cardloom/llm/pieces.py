"""Encode and decode with a SentencePiece BPE model without running merges over whole words.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible,
meaning that BPE on their concatenation yields the same two pieces. Words are therefore encoded left
to right by taking the longest match compatible with the previous piece, backtracking if there is
none. Each prefix has a unique encoding, so failed positions are never retried.
"""

from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from cardloom.llm.arrays import (
    TextBuffer,
    list_offsets,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
)
from cardloom.llm.frames import apply_in_batches, sanitize_text

BATCH_BYTES = 2**21
WORD_CACHE_SIZE = 2**18
PAIR_CACHE_SIZE = 2**17
# Longer words rarely repeat. Not caching them also bounds the cache size in bytes.
MAX_CACHED_WORD_LENGTH = 32
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_NO_MERGE = -np.inf
# Sentinel bytes that never occur in UTF-8. _CONTROL marks control ids, which separate adjacent bytes.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_SURROGATE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDCFF), "\N{REPLACEMENT CHARACTER}"
) | {0xDCFF: None}


class WordSplitter:
    """Splits words into BPE pieces, with merge priority given by ``scores`` (leftmost on ties).

    Out-of-vocabulary characters are returned as single-character pieces.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        reachable = {piece for piece in scores if self.merged(piece) == [piece]}
        # Aho-Corasick reports matches by end position, so build and run it on reversed strings.
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in reachable:
            self._automaton.add_word(piece[::-1], piece)
            prefixes = (piece[:size] for size in reversed(range(len(piece))))
            self._shorter[piece] = next(
                p for p in prefixes if p in reachable or len(p) < 2
            )
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(PAIR_CACHE_SIZE)(
            lambda left, right: self.merged(left + right) == [left, right]
        )

    def merged(self, text: str) -> list[str]:
        """Tokenize a short string with the naive BPE merge loop."""
        get_score = self._scores.get
        parts = list(text)
        pair_scores = [get_score(a + b, _NO_MERGE) for a, b in pairwise(text)]
        while (best_score := max(pair_scores, default=_NO_MERGE)) > _NO_MERGE:
            index = pair_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del pair_scores[index]
            for left in range(max(index - 1, 0), min(index + 1, len(pair_scores))):
                pair_scores[left] = get_score(parts[left] + parts[left + 1], _NO_MERGE)
        return parts

    def split(self, word: str) -> list[str]:
        """Split a word into pieces in linear time."""
        # The automaton reports the longest match first at each position.
        reversed_word = word[::-1]
        matches = dict(reversed([*self._automaton.iter(reversed_word)]))
        longest = ["", *map(matches.get, range(len(word)), reversed_word)][::-1]
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces = []
        start = 0
        piece = longest[0]
        while piece:
            end = start + len(piece)
            is_viable = not failed_bitset[end >> 3] >> (end & 7) & 1
            if is_viable and (not pieces or self._are_compatible(pieces[-1], piece)):
                pieces.append(piece)
                start, piece = end, longest[end]
            elif not (piece := self._shorter.get(piece)):
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
        return pieces


class SentencePieceCodec:
    """Encoder and decoder matching the sentencepiece library's output for a ``.model`` file.

    The model must use BPE with byte fallback and no normalization other than a dummy prefix space.
    Other models are rejected. Only the vocabulary is sent to executors, not the library's processor.
    """

    def __init__(self, path: str | Path):
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self._begin_and_end = (model.bos_id(), model.eos_id())
        self._ids = {}
        self._scores = {}
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        piece_bytes = []
        has_leading_space = np.zeros(len(model), bool)
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_control(token_id):
                piece_bytes.append(_CONTROL)
            elif model.is_byte(token_id):
                piece_bytes.append(
                    bytes.fromhex(piece[3:-1]).replace(_CONTROL, _INVALID)
                )
            elif model.is_unknown(token_id):
                piece_bytes.append(model.decode([token_id]).encode())
            else:
                text = piece.replace(SPACE_MARK, " ")
                self._ids[text], self._scores[text] = token_id, model.get_score(
                    token_id
                )
                piece_bytes.append(text.encode())
                has_leading_space[token_id] = text.startswith(" ")
        self._spellings = pa.array(piece_bytes)
        self._has_own_space = has_leading_space
        self._is_gap = _build_split_table(self._ids)
        if not self._agrees_with(model):
            raise ValueError(
                f"{path} is not a plain merge-type model with byte fallback"
            )

    def encode(self, text: Column | str, framed: bool = False) -> Column:
        """Encode text as token ids, adding BOS and EOS if ``framed``. Null is treated as empty."""
        encode = partial(self.encode_texts, framed=framed)
        return apply_in_batches(encode, sanitize_text(text), "array<int>", BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null list is treated as empty, and null ids are skipped.

        Each invalid UTF-8 byte becomes U+FFFD. Out-of-vocabulary ids raise an error.
        """
        ids_or_empty = coalesce(ids, array().cast("array<int>"))
        return apply_in_batches(self.decode_lists, ids_or_empty, "string")

    def round_trip(self, text: Column | str, framed: bool = False) -> Column:
        """Encode and decode in one pass, returning a struct of ``packed_ids`` and ``decoded``.

        Ids are packed as little-endian uint32, the format that training data loaders read.
        """

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            id_lists = self.encode_texts(texts, framed)
            ids = id_lists.flatten().to_numpy().astype("<u4")
            offsets = list_offsets(id_lists)
            packed = pa.array(
                [ids[start:end].tobytes() for start, end in pairwise(offsets)]
            )
            return to_struct_array(
                packed_ids=packed, decoded=self.decode_lists(id_lists)
            )

        schema = "packed_ids binary, decoded string"
        return apply_in_batches(
            round_trip_batch, sanitize_text(text), schema, BATCH_BYTES
        )

    def encode_texts(self, texts: pa.Array, framed: bool = False) -> pa.Array:
        """Encode an Arrow array of texts as in ``encode``, tokenizing each distinct word once."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        words, word_offsets = self._words(
            TextBuffer.of(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        )
        dict_encoded = words.dictionary_encode()
        unique_word_ids = list(
            map(self._word_ids, dict_encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        ids_by_word = pa.array(unique_word_ids, pa.list_(pa.int32())).take(
            dict_encoded.indices
        )
        ids = ids_by_word.flatten().to_numpy()
        offsets = list_offsets(ids_by_word)[word_offsets]
        if framed:
            bos_eos_ids = np.tile(self._begin_and_end, len(texts))
            ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
            offsets = sizes_to_offsets(np.diff(offsets) + 2)
        return to_list_array(ids, offsets)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists as in ``decode``."""
        ids = id_lists.flatten()
        offsets = list_offsets(id_lists)
        piece_bytes = self._spellings.take(ids).fill_null(_CONTROL)
        # Strip the dummy prefix space from the first non-control token of each text.
        text_indices = np.append(
            np.flatnonzero(pc.not_equal(piece_bytes, _CONTROL)), len(ids)
        )
        has_leading_space = np.append(self._has_own_space[ids.fill_null(0)], False)
        prefix_lengths = has_leading_space[
            text_indices[text_indices.searchsorted(offsets[:-1])]
        ].tolist()
        joined = pc.binary_join(to_list_array(piece_bytes, offsets), b"").to_pylist()
        texts = (
            _text(raw.strip(_CONTROL)[skip:])
            for raw, skip in zip(joined, prefix_lengths)
        )
        return pa.array(texts, pa.string())

    @cached_property
    def _word_ids(self) -> Callable[[str], tuple[int, ...]]:
        split = WordSplitter(self._scores).split
        vocab = self._ids
        byte_ids = self._byte_ids

        def encode_word(word: str) -> tuple[int, ...]:
            token_ids = []
            for piece in split(word):
                if piece in vocab:
                    token_ids.append(vocab[piece])
                else:
                    token_ids += (byte_ids[byte] for byte in piece.encode())
            return tuple(token_ids)

        encode_cached = lru_cache(WORD_CACHE_SIZE)(encode_word)
        return lambda word: (
            encode_cached(word)
            if len(word) <= MAX_CACHED_WORD_LENGTH
            else encode_word(word)
        )

    def _words(self, texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
        """Split at boundaries no piece can span, returning the words and each text's word offset."""
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._is_gap.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(texts.data)
        words = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return words, boundaries.searchsorted(texts.offsets)

    def __getstate__(self) -> dict:
        """Exclude the automaton and caches from pickling; they are rebuilt lazily."""
        return {
            name: value for name, value in vars(self).items() if name != "_word_ids"
        }

    def _agrees_with(self, model: SentencePieceProcessor) -> bool:
        pieces = list(self._ids)
        edge_case_text = "  A\N{LATIN SMALL LIGATURE FI}\t\U0010fffd "
        samples = [edge_case_text, " ".join(pieces), "".join(pieces[::10])]
        actual_ids = self.encode_texts(pa.array(samples)).to_pylist()
        return all(map(model.is_byte, self._byte_ids)) and actual_ids == model.encode(
            samples
        )


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a byte-pair lookup table marking character boundaries that no piece spans."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary.ravel()


def _text(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)
