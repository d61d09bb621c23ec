"""Reader and writer for a shard of token ids in the zstandard seekable format.

| Section | Contents |
| --- | --- |
| One frame per document | Little-endian token ids, compressed independently of other frames |
| Skippable frame | Bytes per token id, then each document's id and null flag |
| Skippable frame | Seek table: compressed size, raw size and checksum per frame above, and a footer |

Any zstandard tool can decompress the file to a plain stream of token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tillbook.errors import UnreadableInputError
from tillbook.llm.arrays import sizes_to_offsets

# Magic numbers and flag of the seekable format, and the skippable frame type of our document index.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_DOCUMENTS_FRAME_MAGIC = 0x184D2A50

_FRAME_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class ShardWriter:
    """Appends documents to a stream, keeping only their ids and seek table entries in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document index and the seek table."""
        doc_index = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DOCUMENT_DTYPE
        )
        metadata = self._compressor.compress(
            bytes([self._id_bytes]) + doc_index.tobytes()
        )
        self._write_frame(_pack_skippable_frame(_DOCUMENTS_FRAME_MAGIC, metadata), b"")
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class ShardReader:
    """Reads individual documents from a shard, raising ``UnreadableInputError`` on corrupt data."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file, self._name = file, name
        compressed_sizes, content_sizes, self._checksums = self._seek_table().T
        self._offsets = sizes_to_offsets(compressed_sizes)
        metadata_frame = file.read_at(int(compressed_sizes[-1]), self._offsets[-2])
        metadata = self._decompress(metadata_frame[_FRAME_HEADER.size :])
        doc_index = np.frombuffer(metadata, _DOCUMENT_DTYPE, offset=1)
        self._id_type = np.dtype(f"<u{metadata[0]}")
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["is_null"].copy()
        )
        self.token_bounds = sizes_to_offsets(
            content_sizes[:-1] // self._id_type.itemsize
        )

    def read(self, start: int, stop: int) -> list[np.ndarray]:
        """Fetch the token ids of the documents at positions ``[start, stop)`` in one request."""
        frame_offsets = (
            self._offsets[start : stop + 1] - self._offsets[start]
        ).tolist()
        compressed = self._file.read_at(frame_offsets[-1], self._offsets[start])
        documents = []
        for frame_index, frame_start, frame_end in zip(
            range(start, stop), frame_offsets, frame_offsets[1:]
        ):
            content = self._decompress(compressed[frame_start:frame_end])
            if _checksum(content) != self._checksums[frame_index]:
                raise UnreadableInputError(
                    f"{self._name}: frame {frame_index} fails its checksum"
                )
            documents.append(np.frombuffer(content, self._id_type))
        return documents

    def _seek_table(self) -> np.ndarray:
        footer_offset = self._file.size() - _FOOTER.size
        if footer_offset > 0:
            n_frames, flags, magic = _FOOTER.unpack(
                self._file.read_at(_FOOTER.size, footer_offset)
            )
            size = n_frames * _SEEK_TABLE_ENTRY.size
            if (flags, magic) == (
                _CHECKSUM_FLAG,
                _SEEKABLE_MAGIC,
            ) and 0 < size < footer_offset:
                table = np.frombuffer(
                    self._file.read_at(size, footer_offset - size), "<u4"
                ).reshape(-1, 3)
                if table[:, 0].sum() + _FRAME_HEADER.size + size == footer_offset:
                    return table
        raise UnreadableInputError(f"{self._name} does not end in a valid seek table")

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return zstandard.decompress(frame)
        except zstandard.ZstdError as error:
            raise UnreadableInputError(
                f"{self._name} holds a damaged frame: {error}"
            ) from error


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
