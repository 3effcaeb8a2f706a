"""Tests that unpacking scales linearly with archive size, using synthetic archives."""

import json
import lzma
import random

import pytest

from cardloom.sources import unpacking
from cardloom.sources.unpacking import (
    validate_and_read_archive,
    batch_rows,
    pieces,
    decompress_chunks,
)


def test_large_json_member_is_not_reparsed_for_every_chunk(monkeypatch):
    member = {f"card {i}": [{"text": "é" * 20}] for i in range(5000)}
    document = json.dumps({"cards": member, "after": 1}).encode()
    input_sizes = []
    original_raw_decode = json.JSONDecoder.raw_decode

    def raw_decode_spy(decoder, text, offset):
        input_sizes.append(len(text) - offset)
        return original_raw_decode(decoder, text, offset)

    with monkeypatch.context() as patch:
        patch.setattr(json.JSONDecoder, "raw_decode", raw_decode_spy)
        parsed = list(
            pieces(document[i : i + 500] for i in range(0, len(document), 500))
        )
    assert [piece.value for piece in parsed] == [member, 1, None]
    assert sum(input_sizes) < 4 * len(document)


def test_multistream_decompression_input_scales_linearly(monkeypatch):
    rng = random.Random(1)
    payloads = [rng.randbytes(20_000) for _ in range(100)]
    archive = b"".join(lzma.compress(payload, preset=0) for payload in payloads)
    input_sizes = []
    original_decompressor = lzma.LZMADecompressor

    class DecompressorSpy:
        def __init__(self, archive_format):
            self.stream = original_decompressor(archive_format)

        def __getattr__(self, name):
            return getattr(self.stream, name)

        def decompress(self, data, max_length):
            input_sizes.append(len(data))
            return self.stream.decompress(data, max_length)

    monkeypatch.setattr(lzma, "LZMADecompressor", DecompressorSpy)
    assert b"".join(decompress_chunks(archive)) == b"".join(payloads)
    assert sum(input_sizes) < 5 * len(archive)


@pytest.mark.parametrize("feed_bytes", [1, 3, 4, 64, 2**16])
def test_handles_streams_and_padding_across_chunk_boundaries(monkeypatch, feed_bytes):
    monkeypatch.setattr(unpacking, "_FEED_BYTES", feed_bytes)
    first, second = (
        lzma.compress(payload, preset=0) for payload in (b'{"a": [1,', b" 2]}")
    )
    archive = first + bytes(8) + second + bytes(4)
    assert b"".join(decompress_chunks(archive, 2)) == b'{"a": [1, 2]}'
    assert validate_and_read_archive(archive)[0]["status"] == "extracted"
    assert validate_and_read_archive(first)[0]["status"] == "bad_json"
    for corrupt in (
        b"",
        archive[:-1],
        archive[:-5],
        first + bytes(3) + second,
        archive + b"junk",
    ):
        assert validate_and_read_archive(corrupt) == ({"status": "bad_archive"}, ())


def test_batches_are_bounded_by_character_and_row_counts():
    short = {"lead": ",", "json": None}
    long = {"json": "x" * (unpacking.BATCH_CHARACTERS // 2)}
    rows = [short] * unpacking.BATCH_ROWS + [long] * 5 + [{}]
    batches = list(batch_rows(rows))
    assert list(map(len, batches)) == [unpacking.BATCH_ROWS, 2, 2, 2]
    assert [row for batch in batches for row in batch] == rows
    assert list(batch_rows([])) == []
