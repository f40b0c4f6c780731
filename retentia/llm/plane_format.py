"""A file format that transposes token ids into byte or bit planes and compresses each plane separately.

The high bytes of token ids are nearly constant and the low bytes nearly random. Separating them gives
each plane its own entropy code, and planes beyond the vocabulary's id range compress to a few bytes.

    chunks           per chunk, one Zstandard frame for each of its 4 byte planes or 32 bit planes
    chunk index      Arrow stream: n_ids, plane_bytes (the size of each frame), crc32 of the ids
    document index   Arrow stream: doc_id, n_tokens
    footer           the byte offsets of both indexes as little-endian 64-bit integers, then MAGIC

Every chunk except the last holds the same number of ids. Documents may span chunks.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from retentia.errors import SourceError
from retentia.llm.batches import (
    SLICE_BYTES,
    TOKEN_ID,
    to_binary_array,
    lengths_to_offsets,
    run_offsets,
)

MAGIC = b"IDPLANE1"
PLANES = {"byte": 4, "bit": 32}

_FOOTER = struct.Struct("<QQ8s")
_CHUNK_INDEX_SCHEMA = pa.schema(
    {"n_ids": pa.int64(), "plane_bytes": pa.list_(pa.int64()), "crc32": pa.int64()}
)
_DOCUMENT_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


def to_planes(token_ids: np.ndarray, planes: int) -> np.ndarray:
    """Transpose token ids into one row per byte or bit plane, least significant first."""
    byte_planes = np.ascontiguousarray(
        token_ids.view(np.uint8).reshape(-1, TOKEN_ID.itemsize).T
    )
    if planes == PLANES["byte"]:
        return byte_planes
    return np.array(
        [np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)]
    )


def from_planes(planes: list[np.ndarray], n_ids: int) -> np.ndarray:
    """Reconstruct token ids from their planes. Inverse of ``to_planes``."""
    id_bytes = np.zeros((n_ids, TOKEN_ID.itemsize), np.uint8)
    for byte in range(TOKEN_ID.itemsize):
        if len(planes) == PLANES["byte"]:
            id_bytes[:, byte] = planes[byte]
        else:
            id_bytes[:, byte] = sum(
                np.unpackbits(planes[8 * byte + bit], count=n_ids) << bit
                for bit in range(8)
            )
    return id_bytes.view(TOKEN_ID).ravel()


class PlaneWriter:
    """Appends documents to a stream, buffering less than one chunk of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, chunk_ids: int, planes: int, level: int):
        self._stream = stream
        self._chunk_ids = chunk_ids
        self._planes = planes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = np.zeros(0, TOKEN_ID)
        self._chunks: list[dict] = []
        self._documents: list[pa.RecordBatch] = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, where ``offsets`` delimits each document within ``token_ids``."""
        # take() copies the column, which would otherwise keep its batch's text buffers in memory.
        doc_ids_copy = doc_ids.take(np.arange(len(doc_ids)))
        self._documents.append(
            pa.record_batch(
                [doc_ids_copy, np.diff(offsets)], schema=_DOCUMENT_INDEX_SCHEMA
            )
        )
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> dict[str, int]:
        """Flush the last chunk, write the indexes and footer, and return the document, token and byte counts."""
        if len(self._pending):
            self._write_chunk()
        document_index = pa.Table.from_batches(self._documents, _DOCUMENT_INDEX_SCHEMA)
        index_offsets = []
        for index in (
            pa.Table.from_pylist(self._chunks, _CHUNK_INDEX_SCHEMA),
            document_index,
        ):
            index_offsets.append(self._stream.tell())
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(buffer, index.schema) as writer:
                writer.write_table(index.combine_chunks())
            self._stream.write(buffer.getvalue())
        self._stream.write(_FOOTER.pack(*index_offsets, MAGIC))
        n_ids = sum(chunk["n_ids"] for chunk in self._chunks)
        return {
            "n_documents": len(document_index),
            "n_ids": n_ids,
            "n_bytes": self._stream.tell(),
        }

    def _write_chunk(self) -> None:
        token_ids, self._pending = (
            self._pending[: self._chunk_ids],
            self._pending[self._chunk_ids :],
        )
        frames = [
            self._compressor.compress(plane)
            for plane in to_planes(token_ids, self._planes)
        ]
        self._stream.write(b"".join(frames))
        self._chunks.append(
            {
                "n_ids": len(token_ids),
                "plane_bytes": list(map(len, frames)),
                "crc32": zlib.crc32(token_ids),
            }
        )


class PlaneReader:
    """Provides random access to token ids, reading only the chunks that overlap the requested range."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(MAGIC):
            raise SourceError("This is no complete file of token ids.")
        chunk_index_offset, document_index_offset, _ = _FOOTER.unpack(footer)
        chunk_index, self._documents = (
            pa.ipc.open_stream(file.read_at(end - start, start)).read_all()
            for start, end in pairwise(
                (chunk_index_offset, document_index_offset, footer_offset)
            )
        )
        self._file = file
        self._chunks = chunk_index.to_pylist()
        self._id_bounds = lengths_to_offsets(chunk["n_ids"] for chunk in self._chunks)
        self._byte_bounds = lengths_to_offsets(
            sum(chunk["plane_bytes"]) for chunk in self._chunks
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        chunk_indices = np.flatnonzero(
            (self._id_bounds[1:] > start) & (self._id_bounds[:-1] < stop)
        )
        if not len(chunk_indices):
            return np.zeros(0, TOKEN_ID)
        base_offset = self._id_bounds[chunk_indices[0]]
        return np.concatenate([self._chunk(chunk_idx) for chunk_idx in chunk_indices])[
            start - base_offset : stop - base_offset
        ]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``doc_id``, ``start`` and ``token_ids``, with ``base_offset`` added to each ``start``."""
        doc_ids = self._documents["doc_id"].combine_chunks()
        offsets = lengths_to_offsets(self._documents["n_tokens"].to_numpy())
        for doc_start, doc_end in pairwise(
            run_offsets(offsets[:-1] * TOKEN_ID.itemsize // SLICE_BYTES)
        ):
            token_ids = to_binary_array(
                self.ids(offsets[doc_start], offsets[doc_end]),
                offsets[doc_start : doc_end + 1] - offsets[doc_start],
            )
            start = base_offset + offsets[doc_start:doc_end]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_start:doc_end],
                    "start": start,
                    "token_ids": token_ids,
                }
            )

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        chunk = self._chunks[chunk_idx]
        frame_offsets = lengths_to_offsets(chunk["plane_bytes"])
        compressed = self._file.read_at(frame_offsets[-1], self._byte_bounds[chunk_idx])
        try:
            frames = [
                zstandard.decompress(compressed[start:end])
                for start, end in pairwise(frame_offsets)
            ]
        except zstandard.ZstdError as error:
            raise SourceError(
                f"Chunk {chunk_idx} of a file of token ids is damaged."
            ) from error
        token_ids = from_planes(
            [np.frombuffer(frame, np.uint8) for frame in frames], chunk["n_ids"]
        )
        if zlib.crc32(token_ids) != chunk["crc32"]:
            raise SourceError(f"Chunk {chunk_idx} of a file of token ids is damaged.")
        return token_ids
