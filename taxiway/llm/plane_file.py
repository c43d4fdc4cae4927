"""A random-access file format that stores token IDs as compressed bit or byte planes.

Token IDs are split into fixed-size chunks. Each chunk is transposed so that the first byte (or bit)
of every ID comes first, then the second, and so on. Each plane has its own value distribution and
is compressed as a separate Zstandard frame with a checksum. All numbers are little-endian:

    frames        chunk 0 plane 0, chunk 0 plane 1, ..., chunk 1 plane 0, ...
    chunk index   int64: start offset of each frame, then the end offset of the last frame
    token counts  int64: number of tokens in each document
    document IDs  int64: non-null IDs only; documents with an ID are stored first
    footer        see ``_FOOTER_FORMAT``

This module does not depend on Spark, so a training data loader can read a shard from a file or
from memory.
"""

import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from taxiway.llm.arrays import counts_to_offsets

_MAGIC = b"IDPLANE1"
# Footer fields: tokens per chunk, bits per plane, plane count, frame count, document count,
# non-null document ID count, magic bytes.
_FOOTER_FORMAT = "<IHH3Q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


@dataclass(frozen=True)
class PlaneLayout:
    """Defines how token IDs are split into chunks and planes."""

    chunk_ids: int
    plane_bits: int
    planes: int

    def split(self, token_ids: np.ndarray) -> list[bytes]:
        """Split one chunk into planes, least significant first."""
        shifts = range(0, self.planes * self.plane_bits, self.plane_bits)
        planes = [(token_ids >> shift).astype(np.uint8) for shift in shifts]
        if self.plane_bits == 1:
            planes = [np.packbits(plane & 1) for plane in planes]
        return [plane.tobytes() for plane in planes]

    def merge(self, planes: list[bytes], num_tokens: int) -> np.ndarray:
        """Reconstruct the ``num_tokens`` token IDs of one chunk from its planes."""
        token_ids = np.zeros(num_tokens, np.uint32)
        for plane_idx, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=num_tokens)
            token_ids |= values.astype(np.uint32) << plane_idx * self.plane_bits
        return token_ids


class PlaneWriter:
    """Appends documents to a new file, buffering less than one chunk of token IDs."""

    def __init__(self, file: pa.NativeFile, layout: PlaneLayout, level: int):
        self._file = file
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._frame_sizes: list[int] = []
        self.doc_ids: list[int] = []
        self.counts: list[int] = []
        self.n_ids = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents from their concatenated token IDs. Null ``doc_ids`` must come last."""
        self.doc_ids += doc_ids.drop_null().to_pylist()
        self.counts += token_counts.tolist()
        self.n_ids += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def close(self) -> int:
        """Flush buffered tokens, write the index and footer, and return the file size in bytes."""
        if len(self._pending):
            self._write_chunk()
        for section in (
            counts_to_offsets(np.array(self._frame_sizes)),
            self.counts,
            self.doc_ids,
        ):
            self._file.write(np.array(section, "<i8").tobytes())
        sizes = map(len, (self._frame_sizes, self.counts, self.doc_ids))
        self._file.write(
            struct.pack(_FOOTER_FORMAT, *astuple(self._layout), *sizes, _MAGIC)
        )
        with self._file:
            return self._file.tell()

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.split(chunk):
            self._frame_sizes.append(self._file.write(self._compressor.compress(plane)))


class PlaneReader:
    """Reads arbitrary ranges of token IDs. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, footer_offset)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of id planes")
        *layout_fields, num_frames, num_docs, num_doc_ids, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_bytes = 8 * (num_frames + 1 + num_docs + num_doc_ids)
        index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._frame_offsets, token_counts, doc_ids = np.split(
            index, [num_frames + 1, len(index) - num_doc_ids]
        )
        self._file = file
        self._layout = PlaneLayout(*layout_fields)
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = pa.concat_arrays(
            [pa.array(doc_ids), pa.nulls(num_docs - num_doc_ids, "int64")]
        )
        self.offsets = counts_to_offsets(token_counts)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in a non-empty range, decompressing only the chunks it overlaps."""
        first_chunk, offset = divmod(start, self._layout.chunk_ids)
        chunk_indices = range(first_chunk, -(-stop // self._layout.chunk_ids))
        return np.concatenate([self._chunk(i) for i in chunk_indices])[offset:][
            : stop - start
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        layout = self._layout
        offsets = self._frame_offsets[chunk_idx * layout.planes :][: layout.planes + 1]
        compressed = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = np.split(compressed, offsets[1:-1] - offsets[0])
        num_tokens = min(
            layout.chunk_ids, self.offsets[-1] - chunk_idx * layout.chunk_ids
        )
        return layout.merge(
            [self._decompressor.decompress(frame) for frame in frames], num_tokens
        )
