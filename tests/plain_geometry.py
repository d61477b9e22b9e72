"""Point-by-point WKB boundary parsing and validation, used as a reference for the library's array expressions."""

from __future__ import annotations

import io
import struct
from dataclasses import dataclass
from itertools import combinations

from tests.support import read_rows


@dataclass
class Shape:
    status: str
    polygons: list | None = None

    @property
    def usable(self) -> bool:
        return self.status in ("ok", "plain_polygon")

    @property
    def rings(self) -> list:
        return [ring for polygon in self.polygons for ring in polygon]

    @property
    def points(self) -> list:
        return [point for ring in self.rings for point in ring]


def read_shape(wkb: bytes | None) -> Shape:
    if wkb is None:
        return Shape("missing")
    stream = io.BytesIO(wkb)
    try:
        geometry_type, coordinates = _read_geometry(stream, (3, 6))
    except (struct.error, ValueError):
        return Shape("unreadable")
    if stream.read():
        return Shape("unreadable")
    shape = (
        Shape("ok", coordinates)
        if geometry_type == 6
        else Shape("plain_polygon", [coordinates])
    )
    if not shape.points:
        shape.status = "empty"
    elif any(len(ring) < 4 or ring[0] != ring[-1] for ring in shape.rings):
        shape.status = "bad_ring"
    elif not all(-180 <= x <= 180 and -90 <= y <= 90 for x, y in shape.points):
        shape.status = "out_of_range"
    return shape


def _read_geometry(
    stream: io.BytesIO, allowed_types: tuple[int, ...]
) -> tuple[int, list]:
    byte_order = "><"[[b"\0", b"\1"].index(stream.read(1))]

    def read_values(fmt: str) -> tuple:
        return struct.unpack(
            byte_order + fmt, stream.read(struct.calcsize(byte_order + fmt))
        )

    geometry_type, count = read_values("II")
    if geometry_type not in allowed_types:
        raise ValueError(geometry_type)
    if geometry_type == 6:
        return geometry_type, [_read_geometry(stream, (3,))[1] for _ in range(count)]
    return geometry_type, [
        [read_values("dd") for _ in range(*read_values("I"))] for _ in range(count)
    ]


def brute_force_neighbors(data_dir: str) -> dict[tuple[int, int], int]:
    """Count the shared points of every pair of county boundaries by brute force, omitting pairs with none."""
    shapes = {
        row["ogc_fid"]: read_shape(row["geom"])
        for row in read_rows(data_dir, "county_boundaries")
    }
    points_by_fid = {
        fid: set(shape.points) for fid, shape in shapes.items() if shape.usable
    }
    shared_counts = {
        (a, b): len(points_by_fid[a] & points_by_fid[b])
        for a, b in combinations(sorted(points_by_fid), 2)
    }
    return {pair: count for pair, count in shared_counts.items() if count}
