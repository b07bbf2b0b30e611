"""A chunked file format that stores token ids as separately compressed bit or byte planes.

Low ids are the most frequent, so the high bits are far more predictable than the low bits, and the
planes compress better separately. All numbers are little-endian. A file contains:

1. for each chunk of ``chunk_ids`` ids (the last may be shorter), one zstandard frame per plane;
2. the chunk index: the compressed size of every frame, 32 bits each;
3. a footer: the number of ids, ``chunk_ids``, ``id_bits``, ``plane_bits`` and the magic bytes.

Only NumPy, PyArrow and zstandard are required, so training jobs can read the files directly.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from urllib.parse import urlparse

import numpy as np
import zstandard
from pyarrow import fs

from footfall.llm.vectors import lengths_to_offsets

MAGIC = b"PLN1"

_FOOTER_FORMAT = "<QIBB4s"
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)


@dataclass(frozen=True)
class Layout:
    """Ids per chunk, bits per id, and bits per plane (1 for bit planes, 8 for byte planes)."""

    chunk_ids: int = 1 << 18
    id_bits: int = 32
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.chunk_ids < 1
        ):
            raise ValueError(f"{self} is not a possible layout.")

    @property
    def shifts(self) -> range:
        """The bit offset of each plane."""
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Split a chunk of ids into planes."""
        if int(ids.max()).bit_length() > self.id_bits:
            raise ValueError(f"Id {ids.max()} needs more than {self.id_bits} bits.")
        for shift in self.shifts:
            plane = (ids >> shift).astype(np.uint8)
            yield plane if self.plane_bits == 8 else np.packbits(plane & 1)

    def from_planes(self, planes: Iterable[bytes], count: int) -> np.ndarray:
        """Reconstruct a chunk of ``count`` ids from its planes."""
        ids = np.zeros(count, np.uint32)
        for shift, buffer in zip(self.shifts, planes, strict=True):
            plane = np.frombuffer(buffer, np.uint8)
            plane = plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            ids |= plane.astype(np.uint32) << shift
        return ids


def write_plane_file(
    location: str, batches: Iterable[np.ndarray], layout: Layout
) -> None:
    """Stream batches of ids to a plane file in order, holding one batch in memory at a time."""
    file_system, path = _resolve_filesystem(location)
    file_system.create_dir(path.rpartition("/")[0])
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    sizes = []
    count = 0
    with file_system.open_output_stream(path, compression=None) as file:
        for chunk in _iter_chunks(batches, layout.chunk_ids):
            sizes += [
                file.write(compressor.compress(plane))
                for plane in layout.to_planes(chunk)
            ]
            count += len(chunk)
        file.write(np.array(sizes, "<u4").tobytes())
        file.write(struct.pack(_FOOTER_FORMAT, count, *astuple(layout), MAGIC))


class PlaneFile:
    """Random-access reader for a plane file. Use it as a context manager."""

    def __init__(self, location: str) -> None:
        file_system, path = _resolve_filesystem(location)
        self._file = file_system.open_input_file(path)
        end = self._file.size() - _FOOTER_SIZE
        footer = self._file.read_at(_FOOTER_SIZE, max(end, 0))
        if end < 0 or not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{location} is not a complete plane file.")
        self._count, *layout_fields, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self.layout = Layout(*layout_fields)
        size = 4 * len(self.layout.shifts) * -(-self._count // self.layout.chunk_ids)
        self._offsets = lengths_to_offsets(
            np.frombuffer(self._file.read_at(size, end - size), "<u4")
        )
        self._latest = -1, np.zeros(0, np.uint32)

    def __enter__(self) -> "PlaneFile":
        return self

    def __exit__(self, *error: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._count

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, reading only the chunks that contain them."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(
                f"Ids {start} to {stop} are not among the file's {self._count}."
            )
        step = self.layout.chunk_ids
        chunk_starts = range(start - start % step, stop, step)
        parts = [
            self._chunk(pos // step)[max(start - pos, 0) : stop - pos]
            for pos in chunk_starts
        ]
        return np.concatenate([np.zeros(0, np.uint32), *parts])

    def _chunk(self, index: int) -> np.ndarray:
        if self._latest[0] != index:
            num_planes = len(self.layout.shifts)
            chunk_size = self.layout.chunk_ids
            bounds = self._offsets[
                index * num_planes : (index + 1) * num_planes + 1
            ].tolist()
            buffer = np.frombuffer(
                self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
            )
            frames = np.split(buffer, [end - bounds[0] for end in bounds[1:-1]])
            count = min(chunk_size, self._count - index * chunk_size)
            self._latest = index, self.layout.from_planes(
                map(zstandard.decompress, frames), count
            )
        return self._latest[1]


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlparse(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix(
            "file:"
        )
    # Hadoop uses the s3a:// scheme for S3, while Arrow expects s3://.
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _iter_chunks(
    batches: Iterable[np.ndarray], chunk_size: int
) -> Iterator[np.ndarray]:
    remainder = np.zeros(0, np.uint32)
    for batch in batches:
        ids = np.concatenate([remainder, batch])
        *full_chunks, remainder = np.split(ids, range(chunk_size, len(ids), chunk_size))
        yield from full_chunks
    if len(remainder):
        yield remainder
