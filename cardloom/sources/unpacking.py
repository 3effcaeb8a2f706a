"""Extract xz-compressed JSON inside a task, the only step with no built-in Spark function.

Documents are streamed and split at entry boundaries, so task memory scales with the largest entry
rather than the whole document. Spark then parses the entries in parallel.
"""

import codecs
import json
import lzma
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

from pyspark import cloudpickle

# Pickle these helpers with the task closure so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 * 2**20
# Documents are buffered until validated. Any that exceed this limit are read twice instead.
MAX_BUFFER_BYTES = 64 * 2**20
_FRAGMENT_OVERHEAD_BYTES = 300
# The decompressor copies unconsumed input, so keep input chunks small.
_FEED_BYTES = 2**16
BATCH_ROWS = 2048
BATCH_CHARACTERS = 8 * 2**20

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_XZ_PADDING = re.compile(rb"(?:\0{4})*+")
# A value that ends or fails to parse this close to a chunk boundary may continue in the next chunk.
_LOOKAHEAD = 16


class DocumentFragment(NamedTuple):
    """A slice of a document. Concatenating every ``lead`` and ``text`` reproduces the document."""

    lead: str
    text: str | None = None
    value: Any = None
    name: str | None = None
    position: int | None = None
    under_data: bool = False


def decompress_chunks(content: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Decompress xz data in chunks, raising ``LZMAError`` if it is corrupt or truncated."""
    offset = 0
    while True:
        decompressor = lzma.LZMADecompressor(lzma.FORMAT_XZ)
        while not decompressor.eof:
            if decompressor.needs_input and offset == len(content):
                raise lzma.LZMAError("the archive is cut short")
            input_chunk = (
                content[offset : offset + _FEED_BYTES]
                if decompressor.needs_input
                else b""
            )
            offset += len(input_chunk)
            yield decompressor.decompress(input_chunk, size)
        if (
            offset := _XZ_PADDING.match(
                content, offset - len(decompressor.unused_data)
            ).end()
        ) == len(content):
            return


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _Cursor:
    """A cursor over chunked JSON text that parses each value with the standard library decoder."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = codecs.iterdecode(chunks, "utf-8")
        self._decode = json.JSONDecoder(parse_constant=_reject_json_constant).raw_decode
        self._text, self._cut, self._at = "", 0, 0

    def _refill(self) -> bool:
        """Double the text buffered since the last ``cut`` to limit parse retries on long values."""
        new_chunks = []
        chars_needed = len(self._text) - self._cut
        while chars_needed >= 0 and (chunk := next(self._chunks, "")):
            new_chunks.append(chunk)
            chars_needed -= len(chunk)
        if new_chunks:
            self._text = "".join([self._text[self._cut :], *new_chunks])
            self._cut, self._at = 0, self._at - self._cut
        return bool(new_chunks)

    def peek(self) -> str:
        """Skip whitespace and return the next character, or an empty string at end of input."""
        while True:
            self._at = _WHITESPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._refill():
                return self._text[self._at : self._at + 1]

    def take(self, *allowed: str) -> str:
        """Consume and return the next character, which must be in ``allowed``."""
        if (char := self.peek()) not in allowed:
            raise ValueError(f"expected one of {allowed}, found {char!r}")
        self._at += 1
        return char

    def value(self) -> Any:
        """Consume and return the next JSON value."""
        self.peek()
        while True:
            try:
                value, end = self._decode(self._text, self._at)
            except json.JSONDecodeError as error:
                at_buffer_end = (
                    "Unterminated" in error.msg
                    or error.pos + _LOOKAHEAD > len(self._text)
                )
                if not (at_buffer_end and self._refill()):
                    raise
            else:
                if end + _LOOKAHEAD <= len(self._text) or not self._refill():
                    self._at = end
                    return value

    def cut(self) -> str:
        """Return the text consumed since the previous call."""
        text, self._cut = self._text[self._cut : self._at], self._at
        return text

    def members(self) -> Iterator[str | None]:
        """Advance to each value in an object or array and yield its key (``None`` for arrays)."""
        closing_bracket = "}" if self.take("{", "[") == "{" else "]"
        separator = (
            self.take(closing_bracket) if self.peek() == closing_bracket else ","
        )
        while separator == ",":
            name = None
            if closing_bracket == "}":
                if not isinstance(name := self.value(), str):
                    raise ValueError("a member's name must be text")
                self.take(":")
            self.peek()
            yield name
            separator = self.take(",", closing_bracket)


def pieces(chunks: Iterator[bytes]) -> Iterator[DocumentFragment]:
    """Split a document into fragments at each top-level member and each member under ``data``.

    Raises ``ValueError`` unless the input is a single well-formed UTF-8 JSON object or array.
    """
    cursor = _Cursor(chunks)

    def read_member(
        name: str | None, position: int, under_data: bool
    ) -> DocumentFragment:
        prefix, value = cursor.cut(), cursor.value()
        return DocumentFragment(
            prefix,
            cursor.cut(),
            value,
            _replace_lone_surrogates(name),
            position,
            under_data,
        )

    for position, name in enumerate(cursor.members()):
        if name == "data" and cursor.peek() in ("{", "["):
            yield DocumentFragment(cursor.cut(), name=name)
            yield from (
                read_member(key, index, True)
                for index, key in enumerate(cursor.members())
            )
        else:
            yield read_member(name, position, False)
    if cursor.peek():
        raise ValueError("text follows the document")
    yield DocumentFragment(cursor.cut())


def read_archive(content: bytes) -> Iterator[DocumentFragment | dict]:
    """Read an archive in a single pass, yielding its document fragments and then a metadata dict.

    The dict contains ``status`` and, if that is ``extracted``, the document's metadata. For any
    other status, the preceding fragments must be discarded.
    """
    size_bytes, envelope = 0, {}

    def decompress_and_count_bytes() -> Iterator[bytes]:
        nonlocal size_bytes
        for chunk in decompress_chunks(content):
            size_bytes += len(chunk)
            yield chunk

    chunks = decompress_and_count_bytes()
    try:
        for fragment in pieces(chunks):
            if not fragment.under_data and fragment.name in ("meta", "data"):
                envelope[fragment.name] = fragment.value
            yield fragment
    except lzma.LZMAError:
        yield {"status": "bad_archive"}
    except (ValueError, RecursionError):
        yield {
            "status": "bad_json" if _is_fully_decompressible(chunks) else "bad_archive"
        }
    else:
        meta = envelope["meta"] if isinstance(envelope.get("meta"), dict) else {}
        yield {
            "status": "extracted",
            "data_date": _to_metadata_string(meta.get("date")),
            "data_version": _to_metadata_string(meta.get("version")),
            "json_size_bytes": size_bytes,
            "has_envelope": "data" in envelope,
        }


def validate_and_read_archive(
    content: bytes, held_bytes: int = MAX_BUFFER_BYTES
) -> tuple[dict, Iterable[DocumentFragment]]:
    """Return an archive's metadata and, only if the entire archive is valid, its fragments."""
    buffer, remaining_bytes = [], held_bytes
    for item in read_archive(content):
        if isinstance(item, dict):
            metadata = item
        elif (
            remaining_bytes := remaining_bytes
            - len(item.lead)
            - len(item.text or "")
            - _FRAGMENT_OVERHEAD_BYTES
        ) >= 0:
            buffer.append(item._replace(value=None))
    if metadata["status"] != "extracted":
        return metadata, ()
    return metadata, (
        buffer if remaining_bytes >= 0 else pieces(decompress_chunks(content))
    )


def batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch rows by count or by total ``lead`` and ``json`` length, never splitting a row."""
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += len(row.get("lead") or "") + len(row.get("json") or "")
        if len(batch) == BATCH_ROWS or char_count >= BATCH_CHARACTERS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def _is_fully_decompressible(chunks: Iterator[bytes]) -> bool:
    try:
        deque(chunks, maxlen=0)
    except lzma.LZMAError:
        return False
    return True


def _to_metadata_string(value: Any) -> str:
    if value is None:
        return "unknown"
    return (
        _replace_lone_surrogates(value) if isinstance(value, str) else json.dumps(value)
    )


def _replace_lone_surrogates(text: str | None) -> str | None:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text and text.encode(errors="replace").decode()
