"""Exact token counts without encoding whole texts.

No token spans a word and the following space, so a text's token count is the sum over its
pre-tokens (words with their leading spaces). Most pre-tokens are vocabulary entries. Each such
entry is encoded before the job starts, and those that encode to one token are counted by lookup.
Only the remaining pre-tokens go through the tokenizer, deduplicated within each batch.
"""

import json
from collections.abc import Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardloom.llm.arrays import TextBuffer, segment_sums
from cardloom.llm.frames import apply_in_batches, sanitize_text
from cardloom.llm.vocabularies import read_byte_level_bpe, token_bytes

BATCH_BYTES = 2**23
MERGE_BATCH_SIZE = 2**13
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class _SentencePieceModel:
    """A SentencePiece model that applies no normalization other than adding a leading space."""

    def __init__(self, path: Path):
        self._model = SentencePieceProcessor(model_proto=path.read_bytes())
        probe = " A\N{LATIN SMALL LIGATURE FI}  \t"
        if self._model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{path} rewrites texts, so its words cannot be counted one by one"
            )
        if any(" " in piece.lstrip(" ") for piece in self.strings()):
            raise ValueError(f"{path} has tokens that span words")

    def strings(self) -> list[str]:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return [piece.replace(SPACE_MARK, " ") for piece in pieces]

    def pre_token_forms(self) -> Iterable[str]:
        return (piece for piece in self.strings() if piece.startswith(" "))

    def prepare(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def merged_counts(self, pre_tokens: Iterable[str]) -> list[int]:
        # The model re-adds the leading space. A lone space encodes to nothing, so count it as 1.
        encoded = self._model.encode(
            [pre_token[1:] for pre_token in pre_tokens], num_threads=1
        )
        return [len(ids) or 1 for ids in encoded]


class _ByteLevelModel:
    """A byte-level BPE model backed by Hugging Face tokenizers."""

    def __init__(self, path: Path):
        spec = read_byte_level_bpe(path) | {"truncation": None, "padding": None}
        self._model = Tokenizer.from_str(json.dumps(spec))
        self._suffix = spec["model"].get("end_of_word_suffix") or ""

    def pre_token_forms(self) -> Iterable[str]:
        for token in self._model.get_vocab(with_added_tokens=False):
            decoded = token_bytes(token.removesuffix(self._suffix)).decode(
                errors="replace"
            )
            yield f" {decoded}" if self._suffix else decoded

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def merged_counts(self, pre_tokens: Iterable[str]) -> list[int]:
        return [
            len(self._model.encode(pre_token, add_special_tokens=False))
            for pre_token in pre_tokens
        ]


class TokenCounter:
    """A token counter matching sentencepiece for ``.model`` files and tokenizers for ``.json``.

    No BOS or EOS token is added and nothing is truncated. Special token strings in the text follow
    the underlying library's default behavior.
    """

    def __init__(self, path: str | Path):
        path = Path(path)
        self._model = (
            _SentencePieceModel(path)
            if path.suffix == ".model"
            else _ByteLevelModel(path)
        )
        candidates = pa.array(
            sorted(set(self._model.pre_token_forms())), pa.large_string()
        )
        self.whole_tokens = candidates.filter(self._merged_counts(candidates) == 1)

    def count(self, text: Column | str) -> Column:
        """Return the token count as a bigint column, with 0 for null or empty text."""
        return apply_in_batches(
            self.count_texts, sanitize_text(text), "bigint", BATCH_BYTES
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in an Arrow array."""
        pre_tokens, offsets = TextBuffer.of(
            self._model.prepare(texts)
        ).cut_before_spaces()
        dict_encoded = pre_tokens.dictionary_encode()
        needs_encoding = ~np.asarray(
            pc.is_in(dict_encoded.dictionary, self.whole_tokens)
        )
        counts = np.ones(len(dict_encoded.dictionary), np.int64)
        counts[needs_encoding] = self._merged_counts(
            dict_encoded.dictionary.filter(needs_encoding)
        )
        return pa.array(segment_sums(counts[dict_encoded.indices.to_numpy()], offsets))

    def _merged_counts(self, pre_tokens: pa.Array) -> np.ndarray:
        batches = batched(pre_tokens.to_numpy(zero_copy_only=False), MERGE_BATCH_SIZE)
        return np.concatenate(
            [np.zeros(0, np.int64), *map(self._model.merged_counts, batches)]
        )
