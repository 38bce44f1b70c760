"""Read and write token store shards in the Zstandard seekable format.

    one frame per document    token ids as little-endian unsigned integers, with a checksum
    a skippable frame         catalogue: bytes per token id, followed by the document ids
    a skippable frame         seek table: compressed size, raw size and checksum of each frame above

Any Zstandard tool can decompress a shard to its raw token ids. The trailing seek table lets a
reader fetch and verify individual documents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from quitanda.llm.arrays import lengths_to_offsets

# The magic numbers, frame header, table entry and footer of the seekable format.
_CATALOGUE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80

_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?")])
_MAX_READ_BYTES = 2**22


class CorruptShardError(OSError):
    """Raised when a shard is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _HEADER.pack(magic, len(content)) + content


class ShardWriter:
    """Appends documents to a stream. ``id_bytes`` is the width of a token id, either 2 or 4."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 1) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._entries: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, bool]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> int:
        """Write one document and return its frame index."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compress(uncompressed), uncompressed)
        self._documents.append((doc_id or 0, doc_id is not None))
        return len(self._documents) - 1

    def finish(self) -> None:
        """Write the catalogue and the seek table."""
        catalogue = (
            bytes([self._id_bytes])
            + np.array(self._documents, _DOCUMENT_DTYPE).tobytes()
        )
        self._write_frame(
            _pack_skippable_frame(_CATALOGUE_MAGIC, self._compress(catalogue)), b""
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(_pack_skippable_frame(_TABLE_MAGIC, seek_table + footer))

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class ShardReader:
    """Reads documents from a seekable stream, raising ``CorruptShardError`` on invalid data.

    ``doc_ids`` and ``starts`` hold the document id and starting token offset of each frame.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(table_end, table_end + _FOOTER.size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptShardError("The file does not end in a seek table")
        table_start = table_end - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_start, table_end), _SEEK_ENTRY_DTYPE
        )
        self._offsets = lengths_to_offsets(self._entries["stored"]).tolist()
        if self._offsets[-1] != table_start - _HEADER.size:
            raise CorruptShardError("The seek table does not add up to the file's size")

        compressed = self._read(self._offsets[-2] + _HEADER.size, self._offsets[-1])
        catalogue = self._decompress(compressed)
        self._id_type = np.dtype(f"<u{catalogue[0]}")
        documents = np.frombuffer(catalogue, _DOCUMENT_DTYPE, offset=1).tolist()
        self.doc_ids = [doc_id if has_id else None for doc_id, has_id in documents]
        self.starts = (
            lengths_to_offsets(self._entries["plain"][:-1]) // self._id_type.itemsize
        )

    def documents(self, frames: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield token ids per frame, reading only ``frames`` and coalescing adjacent reads."""
        frames = np.asarray(frames, np.int64)
        block_ids = np.array(
            [self._offsets[frame] // _MAX_READ_BYTES for frame in frames]
        )
        split_points = (
            np.flatnonzero((np.diff(frames) != 1) | (np.diff(block_ids) != 0)) + 1
        )
        for run in np.split(frames, split_points) if len(frames) else ():
            base_offset = self._offsets[run[0]]
            data = memoryview(self._read(base_offset, self._offsets[run[-1] + 1]))
            for frame, (compressed_size, uncompressed_size, checksum) in zip(
                run, self._entries[run].tolist()
            ):
                uncompressed = self._decompress(
                    data[self._offsets[frame] - base_offset :][:compressed_size]
                )
                if (len(uncompressed), _checksum(uncompressed)) != (
                    uncompressed_size,
                    checksum,
                ):
                    raise CorruptShardError(
                        f"Frame {frame} differs from its seek table entry"
                    )
                yield np.frombuffer(uncompressed, self._id_type)

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptShardError("The file is too short for its seek table")
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _decompress(self, frame: bytes | memoryview) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptShardError(str(error)) from error
