"""Arrow file I/O for the model, and compression of word id arrays to reduce shuffle size."""

import posixpath
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_file(table: pa.Table, path: str) -> None:
    """Write an Arrow file atomically. An existing file is left untouched, so task retries are idempotent."""
    filesystem, path = _resolve_filesystem(path)
    if filesystem.get_file_info(path).is_file:
        return
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/_pending-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table.combine_chunks())
    filesystem.move(temp_path, path)


def memory_map_file(path: str) -> pa.Table:
    """Memory-map an Arrow file on a mounted file system, or read it into memory from any other store."""
    filesystem, path = _resolve_filesystem(path)
    source = (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    with source:
        return pa.ipc.open_file(source).read_all()


def pack(rows: Iterable[np.ndarray]) -> bytes:
    """Compress equal-length rows of non-negative integers, entropy-coding each byte plane separately."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    widths, chunks = [], []
    for row in rows:
        widths.append(max((int(row.max(initial=0)).bit_length() + 7) // 8, 1))
        for byte_index in range(widths[-1]):
            chunks.append(
                compressor.compress((row >> 8 * byte_index).astype(np.uint8).tobytes())
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([bytes([len(widths), *widths]), *chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into the original matrix."""
    widths = packed[1 : 1 + packed[0]]
    body = packed[1 + packed[0] :]
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(body), np.uint8
    )
    planes = planes.reshape(sum(widths), -1)
    matrix = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for row, row_planes in zip(matrix, np.split(planes, np.cumsum(list(widths)))):
        for byte_index, plane in enumerate(row_planes):
            row[:, byte_index] = plane
    return matrix.view("<i8")[..., 0]
