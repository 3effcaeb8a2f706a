"""Normalize words and split them into pre-tokens, the units within which BPE merges apply."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from cardloom.llm.vocabularies import get_component_steps, token_bytes

# Default byte-level pre-tokenizer pattern, used when the tokenizer file does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Printable Latin, Greek and Cyrillic characters and common punctuation. None are combining
# characters, and their categories are stable across recent Unicode versions.
_PLAIN_RANGES = (
    (0x21, 0x7E),
    (0xA1, 0x24F),
    (0x386, 0x3CE),
    (0x400, 0x481),
    (0x2010, 0x2027),
)


class ByteLevelPreTokenizer:
    """Applies the normalization and pre-tokenization of a byte-level BPE ``tokenizers`` spec.

    Words within ``_PLAIN_RANGES`` use a translation table and the spec's split pattern, which is
    several times faster. All other words fall back to the library and its Unicode tables.
    """

    def __init__(self, spec: dict):
        tokenizer = Tokenizer.from_str(json.dumps(spec))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._at_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        pattern = _extract_split_pattern(get_component_steps(spec, "pre_tokenizer"))
        self._pattern = pattern and regex.compile(pattern)
        _, max_code_point = _PLAIN_RANGES[-1]
        self._normalized = [
            self._normalize(chr(code)) for code in range(max_code_point + 1)
        ]
        char_class = "".join(
            f"{chr(first)}-{chr(last)}" for first, last in _PLAIN_RANGES
        )
        self._plain_word = f"^(?:[ \n]?[{char_class}])*$"

    def split(self, words: pa.Array) -> tuple[list[str], list[int], dict[int, int]]:
        """Return the pre-tokens, each word's offset into them, and special token ids by index."""
        pre_tokens, offsets, special_ids = [], [0], {}
        for word, is_plain in zip(
            words.to_numpy(zero_copy_only=False), self._are_plain(words)
        ):
            if is_plain:
                pre_tokens += self._pattern.findall(word.translate(self._normalized))
            else:
                for part in self._at_specials.split(word):
                    if part in self._specials:
                        special_ids[len(pre_tokens)] = self._specials[part]
                        pre_tokens.append(
                            "_"
                        )  # Arbitrary single-byte placeholder for the id.
                    else:
                        splits = self._splitter.pre_tokenize_str(self._normalize(part))
                        pre_tokens += [
                            token_bytes(token).decode() for token, _ in splits
                        ]
            offsets.append(len(pre_tokens))
        return pre_tokens, offsets, special_ids

    def _normalize(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text

    def _are_plain(self, words: pa.Array) -> list[bool]:
        is_plain = np.array(pc.match_substring_regex(words, self._plain_word))
        for special_token in self._specials:
            is_plain &= ~np.asarray(pc.match_substring(words, special_token))
        return (is_plain & bool(self._pattern)).tolist()


def _extract_split_pattern(steps: list[dict]) -> str | None:
    """Return the regex matching pre-tokens, or None if the steps do not reduce to one regex."""
    match steps:
        case [{"add_prefix_space": False} as step] if step.get("use_regex", True):
            return _BYTE_LEVEL_PATTERN
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    return None
