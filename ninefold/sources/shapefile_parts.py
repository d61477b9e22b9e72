"""Assemble encoded records into the component files of a Shapefile. Runs on executors."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby, pairwise
from tempfile import SpooledTemporaryFile
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8

_CHUNK_BYTES = 1 << 20

# The Shapefile type code for polygons, and the record for a feature with no geometry.
_POLYGON_SHAPE_TYPE = 5
_NULL_SHAPE = bytes(4)

# EPSG:4326 in the ESRI WKT dialect used by .prj files.
_WGS_84_WKT = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


class DbfField(NamedTuple):
    """A column of the attribute table. ``kind`` is ``C`` for text and ``N`` for numbers."""

    name: str
    kind: str
    width: int
    decimals: int


def pack_polygons(shapes: pa.Array) -> pa.Array:
    """Encode each list of rings as a polygon shape record, or null if there are no rings."""
    rings = shapes.flatten()
    points = np.column_stack(
        [rings.field(axis).flatten() for axis in ("lon", "lat")]
    ).astype("<f8")
    ring_offsets = np.cumsum([0, *rings.field("lon").value_lengths().to_numpy()])

    def pack_polygon(start_ring: int, end_ring: int) -> bytes:
        vertices = points[ring_offsets[start_ring] : ring_offsets[end_ring]]
        local_offsets = (
            ring_offsets[start_ring:end_ring] - ring_offsets[start_ring]
        ).astype("<i4")
        header = struct.pack(
            "<i4d2i",
            _POLYGON_SHAPE_TYPE,
            *vertices.min(0),
            *vertices.max(0),
            len(local_offsets),
            len(vertices),
        )
        return header + local_offsets.tobytes() + vertices.tobytes()

    ring_ranges = pairwise(
        np.cumsum([0, *shapes.value_lengths().fill_null(0).to_numpy()])
    )
    return pa.array(
        [
            pack_polygon(start, end) if start < end else None
            for start, end in ring_ranges
        ],
        pa.binary(),
    )


def part_files(
    batches: Iterable[pa.RecordBatch], fields: Sequence[DbfField], part_bytes: int
) -> Iterator[tuple[str, Iterable[bytes]]]:
    """Yield the files for a task's sorted ``layer, shape, attributes`` rows, in parts of about ``part_bytes``.

    A row with null attributes is a placeholder that creates the files for a layer with no features.
    Output is deterministic: a retried task produces the same file names and bytes.

    Headers depend on the records that follow them, so records are spooled to temporary files to keep only one
    batch in memory. Callers must consume each file's chunks before advancing to the next file.
    """
    for (layer, part_number), part_batches in groupby(
        _split_batches_by_part(batches, part_bytes), key=lambda item: item[0]
    ):
        stem = f"{layer}/part-{TaskContext.get().partitionId():05d}-{part_number:03d}"
        with ExitStack() as stack:
            shp, shx, dbf = (
                stack.enter_context(SpooledTemporaryFile(_CHUNK_BYTES))
                for _ in range(3)
            )
            count, bbox = 0, b""
            for _, batch in part_batches:
                rows = batch.filter(batch["attributes"].is_valid())
                shapes, records = (
                    rows["shape"].fill_null(_NULL_SHAPE),
                    rows["attributes"],
                )
                _append_shapes(shapes, count, shp, shx)
                dbf.write(
                    _concat_binary_columns(pa.scalar(b" ", records.type), records)
                )
                count, bbox = count + len(rows), _merge_bounding_boxes(
                    bbox + _concat_binary_columns(pc.binary_slice(shapes, 4, 36))
                )
            dbf.write(b"\x1a")
            yield f"{stem}.shp", _iter_chunks(_build_shp_header(shp.tell(), bbox), shp)
            yield f"{stem}.shx", _iter_chunks(_build_shp_header(shx.tell(), bbox), shx)
            yield f"{stem}.dbf", _iter_chunks(_build_dbf_header(count, fields), dbf)
        yield f"{stem}.prj", [_WGS_84_WKT.encode()]
        yield f"{stem}.cpg", [b"UTF-8"]


def _split_batches_by_part(
    batches: Iterable[pa.RecordBatch], part_bytes: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield batch slices keyed by layer and part number, which is derived from each row's byte offset in the task."""
    byte_offset = 0
    for batch in batches:
        row_sizes = _get_byte_lengths(batch["shape"]) + _get_byte_lengths(
            batch["attributes"]
        )
        part_numbers = (byte_offset + np.cumsum(row_sizes) - row_sizes) // part_bytes
        layer_ends = pc.run_end_encode(batch["layer"]).run_ends.to_pylist()
        for start, end in pairwise(
            sorted({0, *layer_ends, *np.flatnonzero(np.diff(part_numbers)) + 1})
        ):
            yield (batch["layer"][start].as_py(), part_numbers[start]), batch.slice(
                start, end - start
            )
        byte_offset += row_sizes.sum()


def _append_shapes(
    shapes: pa.Array, records_written: int, shp: IO[bytes], shx: IO[bytes]
) -> None:
    """Append shapes to the .shp body and index entries to the .shx body. Offsets and lengths are in 16-bit words."""
    word_counts = _get_byte_lengths(shapes) // 2
    headers = (
        np.column_stack([records_written + np.arange(1, len(shapes) + 1), word_counts])
        .astype(">i4")
        .tobytes()
    )
    headers = pa.Array.from_buffers(
        pa.binary(8), len(shapes), [None, pa.py_buffer(headers)]
    ).cast(shapes.type)
    offsets = (
        (HEADER_BYTES + shp.tell()) // 2
        + np.cumsum(word_counts + 4)
        - (word_counts + 4)
    )
    shp.write(_concat_binary_columns(headers, shapes))
    shx.write(np.column_stack([offsets, word_counts]).astype(">i4").tobytes())


def _merge_bounding_boxes(packed_boxes: bytes) -> bytes:
    """Merge concatenated bounding boxes into one, or return empty bytes if there are none."""
    boxes = np.frombuffer(packed_boxes, "<f8").reshape(-1, 4)
    return packed_boxes and struct.pack(
        "<4d", *boxes[:, :2].min(0), *boxes[:, 2:].max(0)
    )


def _iter_chunks(header: bytes, body: IO[bytes]) -> Iterator[bytes]:
    yield header
    body.seek(0)
    while chunk := body.read(_CHUNK_BYTES):
        yield chunk


def _build_shp_header(body_bytes: int, bbox: bytes) -> bytes:
    return struct.pack(">i20xi", 9994, (HEADER_BYTES + body_bytes) // 2) + struct.pack(
        "<2i32s32x", 1000, _POLYGON_SHAPE_TYPE, bbox
    )


def _build_dbf_header(count: int, fields: Sequence[DbfField]) -> bytes:
    """Build the dBASE III header of the .dbf file, with a fixed date to keep the output deterministic."""
    descriptors = b"".join(
        struct.pack(
            "<11sc4x2B14x",
            field.name.encode(),
            field.kind.encode(),
            field.width,
            field.decimals,
        )
        for field in fields
    )
    record_bytes = 1 + sum(field.width for field in fields)
    header = struct.pack(
        "<4BI2H20x", 3, 100, 1, 1, count, 33 + len(descriptors), record_bytes
    )
    return header + descriptors + b"\r"


def _get_byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def _concat_binary_columns(*columns: pa.Array | pa.Scalar) -> bytes:
    separator = pa.scalar(b"", columns[0].type)
    rows = pc.binary_join_element_wise(*columns, separator)
    return pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), separator)[
        0
    ].as_py()
