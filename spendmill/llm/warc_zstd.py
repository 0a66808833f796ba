"""Codec for the IIPC "Zstandard Compression for WARC Files" format.

An archive starts with a skippable frame containing its dictionary. Each record is compressed as a
separate frame, allowing random access by offset while still benefiting from the shared dictionary.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame, which readers ignore.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)

# Size of each training sample, and the minimum number of samples the dictionary trainer needs.
_EXCERPT_BYTES, _MIN_EXCERPTS = 8192, 16
_TRAINING_BYTES_PER_DICTIONARY_BYTE = 30
_READ_BYTES = 1 << 14


def train_dictionary(
    records: Sequence[bytes], size: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary of at most ``size`` bytes on evenly spaced samples of the records."""
    total_bytes = sum(map(len, records))
    size = max(min(size, total_bytes // _TRAINING_BYTES_PER_DICTIONARY_BYTE), 1024)
    positions = [
        (record, i) for record in records for i in range(0, len(record), _EXCERPT_BYTES)
    ]
    stride = max(total_bytes // (size * _TRAINING_BYTES_PER_DICTIONARY_BYTE), 1)
    samples = [
        record[offset : offset + _EXCERPT_BYTES]
        for record, offset in positions[::stride]
    ]
    samples *= -(-_MIN_EXCERPTS // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=512, d=8, f=18, steps=1, split_point=1.0
    )


def compress_archive(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> bytes:
    """Compress one or more records into an archive, using a dictionary trained on them."""
    dictionary = train_dictionary(records, dictionary_bytes)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    frame_header = struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict))
    return b"".join([frame_header, compressed_dict, *map(compressor.compress, records)])


def iter_archive_records(
    archive: bytes | memoryview,
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's frame offset, frame length and bytes. Raise if the archive is corrupt."""
    view = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while (frame_start := offset) < len(view):
        magic, size = struct.unpack_from("<II", view, offset)
        if magic >> 4 == DICTIONARY_MAGIC >> 4:
            offset += len(EMPTY_FRAME) + size
            if magic == DICTIONARY_MAGIC:
                dict_data = bytes(view[offset - size : offset])
                if dict_data.startswith(zstandard.FRAME_HEADER):
                    dict_data = zstandard.decompress(dict_data)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dict_data)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := view[offset : offset + _READ_BYTES]):
                raise ValueError(
                    f"The archive ends inside the record at byte {frame_start}"
                )
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk) - len(frame_decoder.unused_data)
        yield frame_start, offset - frame_start, b"".join(parts)
