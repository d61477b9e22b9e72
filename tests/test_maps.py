"""Tests for the geometry jobs, checked against brute-force reference implementations."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pytest

from ninefold.maps.autocorrelation import county_hot_spots, spatial_autocorrelation
from ninefold.maps.neighbors import county_neighbors, same_class_regions
from ninefold.operators.adjacency import (
    find_shape_contacts,
    find_touching_shapes,
    touching_units,
)
from ninefold.operators.components import connected_components
from ninefold.quality.boundaries import boundary_validation, validate_geometries
from ninefold.quality.label_points import locate_label_points
from ninefold.sources.store import Table
from tests.awkward_data import GEOMETRIES
from tests.plain_csv import decimal
from tests.plain_geometry import brute_force_neighbors, read_shape
from tests.support import (
    assert_same_rows,
    group_rows,
    multi_polygon_wkb,
    read_rows,
    square,
    sql_equivalent_rows,
    write_tables,
)


def test_each_geometry_defect_gets_expected_status(spark):
    examples = [
        (status, geometry)
        for status, geometries in GEOMETRIES.items()
        for geometry in geometries
    ]
    validated_df = validate_geometries(
        spark.createDataFrame(examples, "expected string, geom binary")
    )
    assert [row.status for row in validated_df.collect()] == [
        status for status, _ in examples
    ]


def test_all_boundaries_are_validated(spark, data_dir):
    expected = []
    for grain in ("state", "county"):
        for row in read_rows(data_dir, f"{grain}_boundaries"):
            shape = read_shape(row["geom"])
            counts = (
                [None] * 3
                if shape.polygons is None
                else map(len, (shape.polygons, shape.rings, shape.points))
            )
            expected.append(
                (grain, row["ogc_fid"], shape.status, shape.usable, *counts)
            )
    assert_same_rows(boundary_validation(spark, data_dir), expected)


def test_neighbors_match_brute_force(spark, data_dir):
    expected = [
        (*pair, shared_points)
        for pair, shared_points in brute_force_neighbors(data_dir).items()
    ]
    assert_same_rows(county_neighbors(spark, data_dir), expected)


def test_shapes_at_high_degree_vertex_are_paired_once_across_blocks(spark):
    wedges = [
        (multi_polygon_wkb([[(0, 0), (x, 50), (x + 1, 50), (0, 0)]]),)
        for x in range(30)
    ]
    pairs_df = find_touching_shapes(
        find_shape_contacts(spark.createDataFrame(wedges, "geom binary")),
        block_shapes=4,
    )
    num_self_pairs, num_adjacent_pairs = 30, 29
    expected = [
        (3, num_self_pairs),
        (2, num_adjacent_pairs),
        (1, 30 * 29 // 2 - num_adjacent_pairs),
    ]
    assert_same_rows(pairs_df.groupBy("shared_points").count(), expected)


def test_touching_units_does_not_enumerate_pairs_at_high_degree_vertex(spark):
    x_coords = np.linspace(0, 80, 20_001).tolist()
    wedges = [
        (multi_polygon_wkb([[(0, 0), (a, 50), (b, 50), (0, 0)]]),)
        for a, b in zip(x_coords, x_coords[1:])
    ]
    pairs_df, clique_members_df = touching_units(
        find_shape_contacts(spark.createDataFrame(wedges, "geom binary"))
    )
    assert (pairs_df.count(), clique_members_df.count()) == (1, 20_000)


def reference_label_matches(data_dir: str) -> Iterator[tuple]:
    counties = read_rows(data_dir, "county_boundaries")
    coord_columns = ("intptlon20", "intptlat20")
    x, y = (
        np.array([decimal(row[column] or "") for row in counties], float)[:, None]
        for column in coord_columns
    )

    def count_ray_crossings(ring: list[tuple[float, float]]) -> np.ndarray:
        (x0, y0), (x1, y1) = np.array(ring[:-1]).T, np.array(ring[1:]).T
        is_left = ((x1 - x0) * (y - y0) - (x - x0) * (y1 - y0)) * (y1 - y0) > 0
        return (((y0 > y) != (y1 > y)) & is_left).sum(axis=1)

    for grain in ("county", "state"):
        containing_fids = [[] for _ in counties]
        for row in read_rows(data_dir, f"{grain}_boundaries"):
            if (shape := read_shape(row["geom"])).usable:
                for i in np.flatnonzero(
                    sum(
                        sum(map(count_ray_crossings, polygon)) % 2
                        for polygon in shape.polygons
                    )
                ):
                    containing_fids[i].append(row["ogc_fid"])
        for row, fids, is_missing in zip(
            counties, containing_fids, np.isnan(x + y).ravel()
        ):
            match = (
                row["ogc_fid"]
                if grain == "county" and row["ogc_fid"] in fids
                else min(fids, default=None)
            )
            yield row["ogc_fid"], grain, None if is_missing else len(fids), match


def test_label_points_match_brute_force_point_in_polygon(spark, data_dir):
    assert_same_rows(
        locate_label_points(spark, data_dir), reference_label_matches(data_dir)
    )


def test_point_in_polygon_excludes_holes_and_includes_exclaves(spark, tmp_path):
    shape = multi_polygon_wkb(
        [square(0, 0, 9), square(3, 3, 3)], [square(-20, -20)], [square(0, 0, 2)]
    )
    points = [("1", "1"), ("4", "4"), ("-19.5", "-19.5"), ("1e200", "0"), ("x", "1")]
    rows = [
        {"ogc_fid": fid, "geom": shape, "intptlon20": x, "intptlat20": y}
        for fid, (x, y) in enumerate(points)
    ]
    matches_df = locate_label_points(
        spark, write_tables(tmp_path, {"county_boundaries": rows})
    ).filter("grain = 'county'")
    assert_same_rows(
        matches_df.drop("grain"),
        [(0, 5, 0), (1, 0, None), (2, 5, 2), (3, 0, None), (4, None, None)],
    )


@pytest.fixture(params=[16, 2], ids=["few_crowds", "every_junction_a_crowd"])
def either_crowding(request, monkeypatch) -> None:
    capped_touching_units = partial(touching_units, max_paired=request.param)
    monkeypatch.setattr(
        "ninefold.maps.autocorrelation.touching_units", capped_touching_units
    )


def iter_yearly_maps(data_dir: str) -> Iterator[tuple[int, str, dict[int, float]]]:
    for (year,), rows in group_rows(
        sql_equivalent_rows("county_annual_layers", data_dir), "year"
    ).items():
        for measure in ("suicide_percent", "unemployment_percent"):
            rows_by_fid = group_rows(
                (row for row in rows if row[measure] is not None), "ogc_fid"
            )
            yield year, measure, {
                fid: max(row[measure] for row in fid_rows)
                for (fid,), fid_rows in rows_by_fid.items()
            }


def test_morans_i_matches_reference_formula(spark, data_dir, either_crowding):
    neighbors = brute_force_neighbors(data_dir)
    expected = []
    for year, measure, values in iter_yearly_maps(data_dir):
        mean, variance = np.mean(list(values.values())), np.var(list(values.values()))
        products = [
            (values[a] - mean) * (values[b] - mean)
            for a, b in neighbors
            if a in values and b in values
        ]
        expected.append(
            (
                year,
                measure,
                len(values),
                len(products),
                float(np.mean(products) / variance),
            )
        )
    assert_same_rows(spatial_autocorrelation(spark, data_dir), expected)


def test_hot_spots_match_getis_ord_formula(spark, data_dir, either_crowding):
    neighbors = brute_force_neighbors(data_dir)
    expected = []
    for year, measure, values in iter_yearly_maps(data_dir):
        x = np.array(list(values.values()))
        n = len(values)
        weights = np.array(
            [
                [a == b or (min(a, b), max(a, b)) in neighbors for b in values]
                for a in values
            ]
        )
        sizes = weights.sum(1)
        z_scores = (weights @ x - x.mean() * sizes) / (
            x.std() * np.sqrt((n * sizes - sizes**2) / (n - 1))
        )
        z_scores[abs(z_scores) <= 1e-9] = 0
        for (fid, value), size, z in zip(
            values.items(), sizes.tolist(), z_scores.tolist()
        ):
            spot_type = "hot" if z >= 1.96 else "cold" if z <= -1.96 else None
            expected.append((year, measure, fid, value, size - 1, z, spot_type))
    assert {spot_type for *_, spot_type in expected} == {"hot", "cold", None}
    assert_same_rows(county_hot_spots(spark, data_dir), expected)


def test_regions_match_reference_connected_components(
    spark, data_dir, either_plan, monkeypatch
):
    components_with_contraction = partial(connected_components, max_task_edges=50)
    monkeypatch.setattr(
        "ninefold.maps.neighbors.connected_components", components_with_contraction
    )
    neighbors, expected = brute_force_neighbors(data_dir), []
    for key, rows in group_rows(
        sql_equivalent_rows("county_annual_layers", data_dir), "year", "bimode"
    ).items():
        region_by_fid = {row["ogc_fid"]: {row["ogc_fid"]} for row in rows}
        for a, b in neighbors:
            if a in region_by_fid and b in region_by_fid:
                region_by_fid.update(
                    dict.fromkeys(merged := region_by_fid[a] | region_by_fid[b], merged)
                )
        expected += [
            (*key, fid, min(region), len(region))
            for fid, region in region_by_fid.items()
        ]
    assert max(size for *_, size in expected) > 2
    assert_same_rows(same_class_regions(spark, data_dir), expected)
