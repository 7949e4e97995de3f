"""Read and write token id files in the Zstandard seekable format, with one frame per document.

    frame | frame | ... | skippable frame: bytes per id, document ids | skippable frame: seek table

The seek table stores each frame's compressed size, uncompressed size and checksum. Any Zstandard decoder can
decompress a whole file to its raw stream of token ids, since it ignores the two skippable frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from holdfast.errors import ValidationError

# Magic numbers of the format. The first is in the range that Zstandard reserves for application data.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = "<II"
_DOCUMENTS_HEADER = "<IB"
_FOOTER = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


def write_token_file(
    file: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    bytes_per_id: int,
    level: int,
) -> tuple[list[int | None], int]:
    """Write each (doc_id, ids) pair as one frame, and return the document ids and the total token count."""
    compressor = zstandard.ZstdCompressor(level=level)
    doc_ids, entries = [], []
    for doc_id, ids in documents:
        uncompressed = ids.astype(f"<u{bytes_per_id}").tobytes()
        frame = compressor.compress(uncompressed)
        file.write(frame)
        doc_ids.append(doc_id)
        entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))

    doc_id_bytes = np.array(
        [(doc_id or 0, doc_id is None) for doc_id in doc_ids], _DOCUMENT_DTYPE
    ).tobytes()
    header = struct.pack(
        _DOCUMENTS_HEADER, _checksum(doc_id_bytes, bytes_per_id), bytes_per_id
    )
    documents_frame = _skippable_frame(_DOCUMENTS_MAGIC, header + doc_id_bytes)
    seek_table = np.array(
        [*entries, (len(documents_frame), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
    )
    footer = struct.pack(_FOOTER, len(seek_table), _CHECKSUM_FLAG, _FOOTER_MAGIC)
    file.write(
        documents_frame
        + _skippable_frame(_SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
    )
    return doc_ids, int(seek_table["plain"].sum(dtype=np.int64)) // bytes_per_id


class TokenFile:
    """A lazy token file reader. Only the trailing metadata is read up front: each frame's `doc_ids` and `n_tokens`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        table_end = file.size() - struct.calcsize(_FOOTER)
        _require(table_end >= 0, "it is too short")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), table_end)
        )
        table_start = table_end - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        _require(
            (magic, flags) == (_FOOTER_MAGIC, _CHECKSUM_FLAG)
            and 0 < table_start < table_end,
            "no seek table",
        )
        self._entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), _SEEK_ENTRY_DTYPE
        )
        self._frame_ends = np.cumsum(self._entries["compressed"], dtype=np.int64)
        header_size = struct.calcsize(_SKIPPABLE_HEADER)
        _require(
            self._frame_ends[-1] + header_size == table_start,
            "the seek table does not fit the file",
        )

        payload = self._frame(n_frames - 1)[header_size:]
        checksum, bytes_per_id = struct.unpack_from(_DOCUMENTS_HEADER, payload)
        doc_id_bytes = payload[struct.calcsize(_DOCUMENTS_HEADER) :]
        _require(
            _checksum(doc_id_bytes, bytes_per_id) == checksum,
            "wrong checksum of the document ids",
        )
        documents = np.frombuffer(doc_id_bytes, _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.n_tokens = self._entries["plain"][:-1].astype(np.int64) // bytes_per_id
        self._id_type = f"<u{bytes_per_id}"
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, frame_idx: int) -> np.ndarray:
        """Return one document's token ids, reading, decompressing and verifying only its frame."""
        _, n_bytes, checksum = self._entries[frame_idx].item()
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_idx))
        except zstandard.ZstdError as error:
            raise ValidationError(
                f"damaged token file: frame {frame_idx} cannot be decompressed"
            ) from error
        _require(
            (len(uncompressed), _checksum(uncompressed)) == (n_bytes, checksum),
            f"wrong checksum of frame {frame_idx}",
        )
        return np.frombuffer(uncompressed, self._id_type)

    def _frame(self, frame_idx: int) -> bytes:
        n_bytes = int(self._entries["compressed"][frame_idx])
        return self._file.read_at(n_bytes, int(self._frame_ends[frame_idx]) - n_bytes)


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(content, seed) & 0xFFFFFFFF


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise ValidationError(f"damaged token file: {reason}")
