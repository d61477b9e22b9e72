"""Point-in-polygon spatial join using a multi-resolution grid index.

Each polygon is indexed at the grid level that suits its extent and vertex count, and each point probes its cell at
every level in use. A cell stores only the edges in its latitude band, so a large, detailed polygon is
spread across many tasks and each point is tested against a small subset of its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ninefold.functions.geometry import decode_shape, if_usable
from ninefold.operators.skew import join_with_salting
from ninefold.runtime import checkpoint_with_metric

# A cell is 2**level degrees wide, so there are at most 30 grid levels.
_FINEST_LEVEL = -20
_CELL_KEY = ["level", "cell_x", "cell_y"]

_EDGES_SQL = """flatten(transform(polygon, ring -> transform(sequence(1, size(ring.lon) - 1), at ->
    struct(ring.lon[at - 1] AS x0, ring.lat[at - 1] AS y0, ring.lon[at] AS x1, ring.lat[at] AS y1))))"""
_CROSSINGS_SQL = """size(filter(edges, e ->
    (e.y0 > lat) != (e.y1 > lat) AND lon < e.x0 + try_divide(lat - e.y0, e.y1 - e.y0) * (e.x1 - e.x0)))"""


def find_containing_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return ``lon, lat, shape_id`` for each of the distinct ``points`` and each usable WKB ``geom`` containing it.

    A shape contains a point if any of its polygons does by the even-odd rule, so points in holes are excluded.
    """
    cells, levels = checkpoint_with_metric(
        _explode_polygon_cells(shapes), F.collect_set("level")
    )
    probes = (
        points.filter("abs(lon) <= 180 AND abs(lat) <= 90")
        .withColumn("level", F.explode(F.lit(sorted(levels)).cast("array<bigint>")))
        .withColumns(
            {
                "cell_x": F.expr(_cell_index_sql("lon")),
                "cell_y": F.expr(_cell_index_sql("lat")),
            }
        )
    )
    # Never broadcast the cells: Spark's size estimate doesn't account for the rows added by explode.
    candidates = join_with_salting(probes, cells.hint("merge"), _CELL_KEY)
    return (
        candidates.filter(f"{_CROSSINGS_SQL} % 2 = 1")
        .select("lon", "lat", "shape_id")
        .distinct()
    )


def _explode_polygon_cells(shapes: DataFrame) -> DataFrame:
    extent = (
        "greatest(array_max(lons) - array_min(lons), array_max(lats) - array_min(lats))"
    )
    cells_per_side = "greatest(sqrt(size(lons)) / 4, 1)"
    in_band = f"cell_y BETWEEN {_cell_index_sql('least(e.y0, e.y1)')} AND {_cell_index_sql('greatest(e.y0, e.y1)')}"

    def explode_cell_range(coords: str) -> str:
        return f"explode(sequence({_cell_index_sql(f'array_min({coords})')}, {_cell_index_sql(f'array_max({coords})')}))"

    return (
        shapes.withColumn("shape", decode_shape("geom"))
        .select(
            "shape_id",
            F.explode(if_usable("shape", F.col("shape.polygons"))).alias("polygon"),
        )
        .selectExpr(
            "shape_id",
            "flatten(polygon.lon) AS lons",
            "flatten(polygon.lat) AS lats",
            f"{_EDGES_SQL} AS edges",
        )
        .selectExpr(
            "*",
            f"greatest(ceil(log2({extent} / {cells_per_side})), {_FINEST_LEVEL}) AS level",
        )
        .selectExpr("*", f"{explode_cell_range('lats')} AS cell_y")
        .withColumn("edges", F.expr(f"filter(edges, e -> {in_band})"))
        .selectExpr(
            "shape_id",
            "level",
            "cell_y",
            "edges",
            f"{explode_cell_range('lons')} AS cell_x",
        )
    )


def _cell_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} / pow(2, level))"
