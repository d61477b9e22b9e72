"""Reference Shapefile reader that parses one value at a time per the spec and validates headers, offsets and lengths."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path


def read_part(shp_path: Path) -> list[tuple[dict, list | None]]:
    """Return the attributes and rings of every feature in one part file."""
    assert (
        shp_path.with_suffix(".cpg").read_text() == "UTF-8"
        and "WGS_1984" in shp_path.with_suffix(".prj").read_text()
    )
    return list(
        zip(
            _parse_attributes(shp_path.with_suffix(".dbf").read_bytes()),
            _read_shapes(shp_path),
            strict=True,
        )
    )


def is_clockwise(ring: list[tuple[float, float]]) -> bool:
    x, y = ring[0]
    return (
        sum(
            (x0 - x) * (y1 - y) - (x1 - x) * (y0 - y)
            for (x0, y0), (x1, y1) in pairwise(ring)
        )
        < 0
    )


def _read_shapes(shp_path: Path) -> list[list | None]:
    shp_bytes = shp_path.read_bytes()
    shx_bytes = shp_path.with_suffix(".shx").read_bytes()
    shapes, offset = [], 100
    for record_number, (offset_words, length_words) in enumerate(
        struct.iter_unpack(">2i", shx_bytes[100:]), 1
    ):
        assert 2 * offset_words == offset and struct.unpack_from(
            ">2i", shp_bytes, offset
        ) == (record_number, length_words)
        shapes.append(
            _parse_rings(shp_bytes[offset + 8 : offset + 8 + 2 * length_words])
        )
        offset += 8 + 2 * length_words
    assert offset == len(shp_bytes)
    points = [point for rings in shapes for ring in rings or [] for point in ring]
    for file_bytes in (shp_bytes, shx_bytes):
        assert struct.unpack_from(">7i", file_bytes) == (
            9994,
            0,
            0,
            0,
            0,
            0,
            len(file_bytes) / 2,
        )
        assert struct.unpack_from("<2i4d", file_bytes, 28) == (
            1000,
            5,
            *_bounding_box(points or [(0, 0)]),
        )
    return shapes


def _parse_rings(record: bytes) -> list | None:
    if record == bytes(4):
        return None
    shape_type, *bbox, ring_count, point_count = struct.unpack_from("<i4d2i", record)
    ring_starts = struct.unpack_from(f"<{ring_count}i", record, 44)
    points = list(struct.iter_unpack("<2d", record[44 + 4 * ring_count :]))
    assert (shape_type, bbox, point_count) == (5, _bounding_box(points), len(points))
    return [points[start:end] for start, end in pairwise([*ring_starts, point_count])]


def _bounding_box(points: list[tuple[float, float]]) -> list[float]:
    xs, ys = zip(*points)
    return [min(xs), min(ys), max(xs), max(ys)]


def _parse_attributes(dbf_bytes: bytes) -> Iterator[dict]:
    record_count, header_size, record_size = struct.unpack_from("<I2H", dbf_bytes, 4)
    assert (
        dbf_bytes[header_size - 1] == 0x0D
        and dbf_bytes[header_size + record_count * record_size :] == b"\x1a"
    )
    descriptors = [
        dbf_bytes[start : start + 32] for start in range(32, header_size - 1, 32)
    ]
    assert record_size == 1 + sum(descriptor[16] for descriptor in descriptors)
    for start in range(header_size, len(dbf_bytes) - 1, record_size):
        row, offset = {}, start + 1
        for descriptor in descriptors:
            text = dbf_bytes[offset : offset + descriptor[16]].decode().rstrip(" ")
            convert = (
                str if descriptor[11:12] == b"C" else float if descriptor[17] else int
            )
            row[descriptor[:11].rstrip(b"\0").decode()] = (
                convert(text) if text else None
            )
            offset += descriptor[16]
        yield row
