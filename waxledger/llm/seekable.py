"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is stored in a skippable frame, so a standard decoder returns the frames' concatenated contents.
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from waxledger.llm.binary_files import read_ranges

# Magic numbers for the seek table frame, the seek table footer, and our custom skippable metadata frame.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_METADATA_MAGIC = 0x184D2A50
_CHECKSUM_FLAG = 0x80
# Layouts: header (magic, size), entry (compressed size, decompressed size, checksum), footer (frames, flags, magic).
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFile(ValueError):
    """Raised when a file has no valid seek table, or a frame fails decompression or checksum verification."""


class SeekableWriter:
    def __init__(self, file: pa.NativeFile, level: int):
        self._file, self._entries = file, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level)
        self.size = 0

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write `metadata` as a trailing skippable frame, followed by the seek table."""
        self._append(
            _SKIPPABLE_HEADER.pack(_METADATA_MAGIC, len(metadata)) + metadata, b""
        )
        seek_table = self._entries + _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._file.write(
            _SKIPPABLE_HEADER.pack(_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))
        self.size += len(frame) + _ENTRY.size


class SeekableReader:
    """Reads the seek table and the metadata frame (`note`) eagerly, and data frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        ) or not 0 < n_frames * _ENTRY.size <= footer_offset:
            raise CorruptFile("The file does not end in a seek table")
        entries = file.read_at(
            n_frames * _ENTRY.size, footer_offset - n_frames * _ENTRY.size
        )
        self._lengths, sizes, self._checksums = (
            np.frombuffer(entries, "<u4").reshape(n_frames, 3).astype(np.int64).T
        )
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self.sizes = sizes[:-1]
        self.note = file.read_at(self._lengths[-1], self._offsets[-1])[
            _SKIPPABLE_HEADER.size :
        ]

    def frames(self, indices: Sequence[int]) -> Iterator[bytes]:
        """Yield the decompressed contents of the frames at `indices`, verifying each checksum."""
        decompressor = zstandard.ZstdDecompressor()
        compressed = read_ranges(
            self._file,
            zip(self._offsets[indices].tolist(), self._lengths[indices].tolist()),
        )
        for index, frame in zip(indices, compressed):
            try:
                content = decompressor.decompress(frame)
            except zstandard.ZstdError as error:
                raise CorruptFile(f"Frame {index} cannot be decompressed") from error
            if _checksum(content) != self._checksums[index]:
                raise CorruptFile(f"Frame {index} does not match its checksum")
            yield content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
