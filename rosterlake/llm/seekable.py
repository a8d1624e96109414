"""Token id files in the Zstandard seekable format, with one independent frame per document.

    frame 0 | frame 1 | ... | catalog | seek table

Each frame stores a document's token ids as little-endian unsigned integers. The catalog stores the
token id width in bytes and the 64-bit document ids. The seek table stores each frame's compressed
size, uncompressed size and checksum (the low 32 bits of its XXH64). The catalog and seek table are
skippable frames, so ``zstd -d`` outputs only the token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from rosterlake.llm.arrays import lengths_to_offsets

# Magic numbers and layouts from the format spec. The catalog could use any skippable frame magic.
_CATALOG_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HEADER, _FOOTER = "<II", "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_CHECKSUM_FLAG = 0x80


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or corrupt."""


class FrameWriter:
    """Appends documents to a stream. The file is not readable until ``finish`` is called."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream = stream
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as a frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the catalog and the seek table."""
        catalog = bytes([self._id_bytes]) + np.array(self.doc_ids, "<i8").tobytes()
        catalog += struct.pack("<I", _checksum(catalog))
        self._write(_pack_skippable_frame(_CATALOG_MAGIC, catalog), b"")
        footer = struct.pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        self._stream.write(_pack_skippable_frame(_TABLE_MAGIC, seek_table + footer))

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class FrameReader:
    """Random-access document reader. Opening a file reads only the seek table and the catalog."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        header_size = struct.calcsize(_HEADER)
        footer_size = struct.calcsize(_FOOTER)
        footer_offset = stream.seek(0, 2) - footer_size
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, footer_size)
        )
        _require(
            magic == _FOOTER_MAGIC and flags == _CHECKSUM_FLAG, "it has no seek table"
        )
        table_offset = footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_offset, footer_offset - table_offset), _SEEK_ENTRY_DTYPE
        )
        self._offsets = lengths_to_offsets(self._entries["stored"]).tolist()
        _require(
            self._offsets[-1] + header_size == table_offset,
            "its seek table does not fit it",
        )
        catalog = self._frame(n_frames - 1)[header_size:]
        _require(
            catalog[-4:] == struct.pack("<I", _checksum(catalog[:-4])),
            "its catalog is wrong",
        )
        self._id_bytes = catalog[0]
        self.doc_ids = np.frombuffer(catalog[1:-4], "<i8")
        self.token_bounds = lengths_to_offsets(
            self._entries["plain"][:-1] // self._id_bytes
        )

    def ids(self, index: int) -> np.ndarray:
        """Return the token ids of document ``index``, reading and verifying only its frame."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(f"frame {index} cannot be decompressed") from error
        _, size, checksum = self._entries[index].item()
        _require(
            (len(uncompressed), _checksum(uncompressed)) == (size, checksum),
            f"frame {index} is wrong",
        )
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._read(start, end - start)

    def _read(self, offset: int, size: int) -> bytes:
        _require(offset >= 0, "it is too short")
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise CorruptTokenFile(f"not a sound token file: {reason}")
