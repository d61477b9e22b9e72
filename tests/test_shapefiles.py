"""Tests for the shapefile export, using an independent reader to verify the output."""

from __future__ import annotations

import tracemalloc
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ninefold.functions.classes import PALETTE
from ninefold.maps.shapefiles import SHORT_FIELD_NAMES, shapefile_export
from ninefold.sources.shapefile_parts import DbfField, pack_polygons, part_files
from ninefold.sources.task_files import write_files
from ninefold.study import Study
from tests.plain_geometry import read_shape
from tests.plain_shapefile import is_clockwise, read_part
from tests.support import square


def expected_feature(row: dict) -> tuple[dict, list | None]:
    shape = read_shape(row.pop("geometry"))
    rings = [
        ring if is_clockwise(ring) == (index == 0) else ring[::-1]
        for polygon in (shape.polygons if shape.usable else [])
        for index, ring in enumerate(polygon)
    ]
    attributes = {
        SHORT_FIELD_NAMES.get(name, name): (
            (value.rstrip(" ") or None) if isinstance(value, str) else value
        )
        for name, value in {
            **row,
            "fill_color": PALETTE[row["bimode"]],
            "srid": 4326,
        }.items()
    }
    return attributes, rings or None


def test_new_export_does_not_overwrite_previous_export(spark, small_data, store):
    for year in (2007, 2008):
        counts = shapefile_export(
            spark, small_data, Study(year, year), store.root
        ).collect()
        assert {row.layer[-2:] for row in counts} == {str(year)[-2:]}
    export_dir = Path(store.root, "shapefiles")
    assert sorted(
        str(path.relative_to(export_dir)) for path in export_dir.glob("*/state_*")
    ) == [
        "0001/state_suicide_unemployment_geo_07",
        "0002/state_suicide_unemployment_geo_08",
    ]


def test_part_file_is_written_without_full_buffering(tmp_path):
    def make_batch(batch_id: int) -> pa.RecordBatch:
        lon, lat = zip(*square(float(batch_id), 0.0)[::-1])
        [shape] = pack_polygons(pa.array([[{"lon": lon, "lat": lat}]])).to_pylist()
        return pa.RecordBatch.from_pylist(
            [{"layer": "map", "attributes": b"%250d" % batch_id, "shape": shape}] * 500
        )

    def make_files(batches):
        return part_files(batches, [DbfField("id", "N", 250, 0)], part_bytes=1 << 30)

    batches = [make_batch(batch_id) for batch_id in range(100)]
    with patch(
        "pyspark.TaskContext.get", **{"return_value.partitionId.return_value": 0}
    ):
        tracemalloc.start()
        list(write_files(batches, tmp_path.as_uri(), make_files))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert (
        peak_bytes
        < sum(path.stat().st_size for path in (tmp_path / "map").iterdir()) / 3
    )
    [part_path] = tmp_path.glob("map/*.shp")
    assert read_part(part_path) == [
        ({"id": batch_id}, [square(batch_id, 0)[::-1]])
        for batch_id in range(100)
        for _ in range(500)
    ]
