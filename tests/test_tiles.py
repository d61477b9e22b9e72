"""Decode rendered map tiles and compare them pixel by pixel with a reference ray-casting implementation."""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np

from ninefold.functions.classes import PALETTE
from ninefold.maps.tiles import compute_pixel_runs, render_tiles
from tests.plain_geometry import read_shape
from tests.support import (
    assert_same_rows,
    multi_polygon_wkb,
    get_physical_plan,
    session_settings,
    square,
)


def decode_png(data: bytes) -> np.ndarray:
    """Decode a PNG tile into an array of hex colors, with empty strings for transparent pixels."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        (length,) = struct.unpack_from(">I", data, offset)
        body = data[offset + 4 : offset + 8 + length]
        assert struct.unpack_from(">I", data, offset + 8 + length) == (
            zlib.crc32(body),
        )
        chunks[body[:4]], offset = body[4:], offset + 12 + length
    assert (
        struct.unpack(">IIBB", chunks[b"IHDR"][:10]) == (256, 256, 8, 3)
        and chunks[b"tRNS"] == b"\0"
    )
    colors = [
        "",
        *(
            f"#{chunks[b'PLTE'][i : i + 3].hex()}"
            for i in range(3, len(chunks[b"PLTE"]), 3)
        ),
    ]
    return np.array(colors)[
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(256, 257)[
            :, 1:
        ]
    ]


def render_by_ray_casting(
    features: list[tuple[str, bytes]], zoom: int, tile_x: int, tile_y: int
) -> np.ndarray:
    """Render a reference tile by testing each pixel center against every polygon edge."""
    x, y = np.meshgrid(
        *(
            (tile * 256 + np.arange(256) + 0.5) / (256 << zoom)
            for tile in (tile_x, tile_y)
        )
    )
    image = np.full((256, 256), "", "U7")
    for bimode, geometry in sorted(features, key=lambda feature: feature[0]):
        shape = read_shape(geometry)
        for polygon in shape.polygons if shape.usable else []:
            inside = np.zeros((256, 256), bool)
            for ring in polygon:
                lon, lat = np.radians(ring).T
                xs = 0.5 + lon / (2 * np.pi)
                ys = np.clip(0.5 - np.arcsinh(np.tan(lat)) / (2 * np.pi), 0, 1)
                for x0, y0, x1, y1 in zip(xs, ys, xs[1:], ys[1:]):
                    crossed = (y0 > y[:, 0]) != (y1 > y[:, 0])
                    inside[crossed] ^= x[crossed] < x0 + (x1 - x0) * (
                        y[crossed] - y0
                    ) / (y1 - y0)
            image[inside] = PALETTE[bimode]
    return image


def test_tiles_match_ray_casting_for_holes_islands_overlaps_and_tile_borders(
    spark, tiny_tasks
):
    features = [
        (
            "1.2",
            multi_polygon_wkb(
                [square(-50, -40, 80), square(-10, -10, 25)], [square(100, 60, 29)]
            ),
        ),
        (
            "3.3",
            multi_polygon_wkb([[(20, 20), (75, 31), (40, 30), (33, 70), (20, 20)]]),
        ),
        ("2.1", multi_polygon_wkb([square(25, 25, 30)])),
        ("2.2", b"not a polygon"),
        ("1.1", None),
    ]
    features_df = spark.createDataFrame(
        [("map", "county", fid, *feature) for fid, feature in enumerate(features)],
        "layer string, grain string, ogc_fid bigint, bimode string, geom binary",
    )
    tiles = {
        (t.zoom, t.tile_x, t.tile_y): t
        for t in render_tiles(
            features_df, compute_pixel_runs(features_df, max_zoom=2)
        ).collect()
    }
    assert tiles[0, 0, 0].feature_count == 3
    for tile_key in [
        (zoom, x, y)
        for zoom in range(3)
        for x in range(2**zoom)
        for y in range(2**zoom)
    ]:
        expected = render_by_ray_casting(features, *tile_key)
        assert (tile_key in tiles) == (expected != "").any()
        assert (
            tile_key not in tiles or (decode_png(tiles[tile_key].png) == expected).all()
        )


def test_partition_count_scales_with_pixel_count_without_changing_tiles(spark):
    features_df = spark.createDataFrame(
        [
            (
                "map",
                "county",
                fid,
                f"{1 + fid % 3}.1",
                multi_polygon_wkb([square(fid, 0, 40)]),
            )
            for fid in range(60)
        ],
        "layer string, grain string, ogc_fid bigint, bimode string, geom binary",
    )
    parallelism = spark.sparkContext.defaultParallelism
    expected = render_tiles(
        features_df, compute_pixel_runs(features_df, max_zoom=0)
    ).collect()
    with session_settings(
        spark, {"spark.ninefold.taskBytes": str(100_000 // parallelism)}
    ):
        runs_df = compute_pixel_runs(features_df, max_zoom=0)
        tiles_df = render_tiles(features_df, runs_df)
        assert (
            runs_df.rdd.getNumPartitions()
            > compute_pixel_runs(
                features_df.filter("ogc_fid < 30"), 0
            ).rdd.getNumPartitions()
            > parallelism
        )
        assert (
            int(
                re.search(
                    r"rangepartitioning\(tile_x.*, (\d+)\)", get_physical_plan(tiles_df)
                )[1]
            )
            > parallelism
        )
        assert_same_rows(tiles_df, expected)
