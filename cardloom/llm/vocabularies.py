"""Tokenizer file loading. Files are read once on the driver and shipped with tasks."""

import json
import os
from pathlib import Path

_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))

# Byte-level vocabularies encode printable bytes as themselves and the rest from U+0100 upward.
CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 256)
)

_WORDWISE_NORMALIZERS = (
    *({"type": kind} for kind in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return Path(directory, name)


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(CODE_POINT_TO_BYTE).encode("latin-1")


def get_component_steps(spec: dict, component: str) -> list[dict]:
    """List the steps of a tokenizer's normalizer, pre_tokenizer or decoder; empty if unset."""
    steps_key = component.replace("_", "") + "s"
    return spec[component].get(steps_key, [spec[component]]) if spec[component] else []


def read_byte_level_bpe(path: str | Path) -> dict:
    """Read a JSON tokenizer, raising unless it is a byte-level BPE that encodes words separately.

    Its split pattern must also never attach a space to the preceding word; common ones do not.
    """
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pre_tokenizer_types = [
        step["type"] for step in get_component_steps(spec, "pre_tokenizer")
    ]
    is_supported = (
        model.get("type", "BPE") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and pre_tokenizer_types[-1:] == ["ByteLevel"]
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_component_steps(spec, "normalizer")
        )
        and all(
            step["type"] == "ByteLevel" for step in get_component_steps(spec, "decoder")
        )
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and spec["normalizer"])
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a byte-level BPE that treats each word on its own"
        )
    return spec
