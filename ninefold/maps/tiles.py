"""Render the styled layers as 256-pixel PNG tiles in the zoom/x/y scheme of web maps.

Each boundary is rasterized into horizontal pixel runs once per zoom level, and the runs are joined to
the layers. Each task paints a range of tiles. A skewed tile, such as one that shows the whole country,
is split across several tasks whose canvases are then merged. The partition count scales with the pixels to draw.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ninefold.functions.classes import PALETTE
from ninefold.functions.geometry import decode_shape, if_usable
from ninefold.jobs import job
from ninefold.maps import canvas
from ninefold.maps.canvas import TILE_KEY, TILE_PIXELS
from ninefold.operators.panel import union_by_name
from ninefold.operators.skew import estimate_num_partitions
from ninefold.plans.layers import LayerFamily, union_boundaries, for_each_family
from ninefold.runtime import checkpoint, run_concurrently, register_pickle_by_value
from ninefold.sources import files
from ninefold.sources.layouts import LAYER_SOURCES
from ninefold.sources.store import Store
from ninefold.sources.tables import read_sources
from ninefold.study import DEFAULT_STUDY, Study

register_pickle_by_value(canvas)

# The latitude limit that makes the Web Mercator projection square.
_MAX_LATITUDE = 85.0511287798

_FEATURE_KEY = ["ogc_fid", "grain"]
_IMAGE_SCHEMA = "tile_x bigint, tile_y bigint, zoom bigint, layer string, feature_count bigint, image binary"

# Approximate sort memory for one scanline crossing, one pixel run, and one boundary's fills on a tile.
_CROSSING_BYTES = 200
_RUN_BYTES = 32
_FILLS_BYTES = 1000


def compute_pixel_runs(boundaries: DataFrame, max_zoom: int) -> DataFrame:
    """Rasterize each ``geom`` into pixel ``runs``, with one row per ``grain, ogc_fid`` and tile it appears on."""
    decoded = boundaries.select(*_FEATURE_KEY, decode_shape("geom").alias("shape"))
    shapes = checkpoint(
        decoded.select(
            *_FEATURE_KEY, if_usable("shape", F.col("shape.polygons")).alias("polygons")
        )
    )
    num_partitions = estimate_num_partitions(
        shapes.sparkSession,
        _CROSSING_BYTES * _estimate_crossings(_project_edges(shapes), max_zoom),
    )
    # Repartition while each feature is still one row, so later aggregations don't have to shuffle its pixels.
    runs = (
        _scanline_spans(
            _project_edges(shapes.repartition(num_partitions, *_FEATURE_KEY)), max_zoom
        )
        .selectExpr(
            "*",
            f"explode(sequence(west div {TILE_PIXELS}, (east - 1) div {TILE_PIXELS})) AS tile_x",
        )
        .selectExpr("*", f"greatest(west, tile_x * {TILE_PIXELS}) AS first")
        .selectExpr(
            *_FEATURE_KEY,
            "zoom",
            "tile_x",
            f"line div {TILE_PIXELS} AS tile_y",
            f"int(line % {TILE_PIXELS} * {TILE_PIXELS} + first % {TILE_PIXELS}) AS start",
            f"int(least(east, (tile_x + 1) * {TILE_PIXELS}) - first) AS length",
        )
    )
    by_tile = runs.groupBy(*_FEATURE_KEY, "zoom", "tile_x", "tile_y")
    return by_tile.agg(F.collect_list(F.struct("start", "length")).alias("runs"))


def _estimate_crossings(edges: DataFrame, max_zoom: int) -> float:
    """Estimate the rows `_scanline_spans` sorts: one per scanline crossing, plus one per polygon and zoom level."""
    total_height, polygon_count = edges.selectExpr(
        "zeroifnull(sum(abs(y1 - y0)))", "count_if(is_first_edge)"
    ).first()
    return sum(
        total_height * (TILE_PIXELS << zoom) + polygon_count
        for zoom in range(max_zoom + 1)
    )


def _scanline_spans(edges: DataFrame, max_zoom: int) -> DataFrame:
    """Return the pixel spans ``[west, east)`` that each polygon covers per scanline (``line``) and zoom level.

    A pixel is covered if its centre is inside the polygon by the even-odd rule, so holes stay unfilled. A
    polygon too small to cover any centre falls back to the pixel of its first vertex, so it remains visible.
    """
    scanlines_sql = "if(top < bottom, sequence(top, bottom - 1), array())"
    # The first edge emits an extra row with a null line, used as the fallback if the polygon has no spans.
    crossings = (
        edges.selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .selectExpr("*", f"shiftleft({TILE_PIXELS}L, zoom) AS size")
        .selectExpr(
            "*",
            "ceil(least(y0, y1) * size - 0.5D) AS top",
            "ceil(greatest(y0, y1) * size - 0.5D) AS bottom",
        )
        .selectExpr(
            "*",
            f"explode(if(is_first_edge, array_append({scanlines_sql}, NULL), {scanlines_sql})) AS line",
        )
        .selectExpr(
            "*",
            "ceil((x0 + (x1 - x0) * ((line + 0.5D) / size - y0) / (y1 - y0)) * size - 0.5D) AS west",
        )
    )
    # Every scanline has an even number of crossings, so they alternate between entering and leaving the polygon.
    window = Window.partitionBy(*_FEATURE_KEY, "polygon", "zoom").orderBy(
        F.asc_nulls_last("line"), "west"
    )
    return (
        crossings.selectExpr(
            "*",
            "least(floor(x0 * size), size - 1) AS x",
            "least(floor(y0 * size), size - 1) AS y",
        )
        .withColumns(
            {
                "east": F.lead("west").over(window),
                "crossing": F.row_number().over(window),
            }
        )
        .filter("line IS NULL OR (crossing % 2 = 1 AND west < east)")
        .withColumn("span", F.row_number().over(window))
        .filter("line IS NOT NULL OR span = 1")
        .selectExpr(
            *_FEATURE_KEY,
            "zoom",
            "nvl(line, y) AS line",
            "nvl(west, x) AS west",
            "nvl(east, x + 1) AS east",
        )
    )


def _project_edges(shapes: DataFrame) -> DataFrame:
    """Explode ``polygons`` into edges ``x0, y0, x1, y1`` in Web Mercator, normalized to 0-1 from the north-west."""

    def project_endpoint(end: int) -> list[str]:
        latitude = f"radians(greatest(-{_MAX_LATITUDE}D, least({_MAX_LATITUDE}D, lat[point + {end}])))"
        return [
            f"lon[point + {end}] / 360 + 0.5D AS x{end}",
            f"0.5D - atanh(sin({latitude})) / (2 * pi()) AS y{end}",
        ]

    return (
        shapes.select(*_FEATURE_KEY, F.posexplode("polygons").alias("polygon", "rings"))
        .select(*_FEATURE_KEY, "polygon", F.posexplode("rings").alias("ring", "axes"))
        .select(*_FEATURE_KEY, "polygon", "ring", "axes.*")
        .selectExpr("*", "explode(sequence(0, size(lon) - 2)) AS point")
        .selectExpr(
            *_FEATURE_KEY,
            "polygon",
            "ring + point = 0 AS is_first_edge",
            *project_endpoint(0),
            *project_endpoint(1),
        )
    )


def render_tiles(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Render one ``png`` per layer and tile.

    ``features`` has ``layer, grain, ogc_fid, bimode``; ``runs`` is the output of `compute_pixel_runs`.
    """
    color_index = F.array_position(F.lit(list(PALETTE)), F.col("bimode"))
    runs = checkpoint(runs)
    [estimated_bytes] = runs.select(
        F.zeroifnull(F.sum(_FILLS_BYTES + _RUN_BYTES * F.size("runs").cast("bigint")))
    ).first()
    num_partitions = estimate_num_partitions(runs.sparkSession, estimated_bytes)
    # Aggregate to one row per boundary, so the join doesn't duplicate its pixels for each of its few layers.
    fills = (
        features.repartition(num_partitions, *_FEATURE_KEY)
        .groupBy(*_FEATURE_KEY, "layer")
        .agg(F.max(color_index).alias("color"))
        .groupBy(*_FEATURE_KEY)
        .agg(F.collect_list(F.struct("layer", "color")).alias("fills"))
    )
    # Force a sort-merge join: Spark estimates the runs from the polygons' size and would broadcast far too much data.
    return (
        runs.repartition(num_partitions, *_FEATURE_KEY)
        .hint("merge")
        .join(fills, _FEATURE_KEY)
        .repartitionByRange(num_partitions, *TILE_KEY, *_FEATURE_KEY)
        .select(*TILE_KEY, "fills", "runs")
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(canvas.paint, _IMAGE_SCHEMA)
        .repartition(*TILE_KEY, "layer")
        .sortWithinPartitions(*TILE_KEY, "layer")
        .mapInArrow(
            partial(canvas.merge, palette=list(PALETTE.values())), _IMAGE_SCHEMA
        )
        .selectExpr(
            "layer", "int(zoom)", "tile_x", "tile_y", "feature_count", "image AS png"
        )
    )


@job
def render_map_tiles(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
    max_zoom: int = 8,
    as_files: bool = False,
) -> DataFrame:
    """Render every layer as transparent PNG tiles from zoom 0 to ``max_zoom``, and store them partitioned by layer.

    Empty tiles are omitted. ``feature_count`` counts the boundaries that cover at least one pixel of the tile.
    With ``as_files``, the tiles are also written as ``tiles/<number>/<layer>/<zoom>/<x>/<y>.png`` for web maps.
    """
    sources = read_sources(spark, data_dir, *LAYER_SOURCES)

    def build_classified_features(family: LayerFamily, panel: DataFrame) -> DataFrame:
        features = family.features(family.classes(panel), sources, study)
        return features.selectExpr(
            "layer", f"'{family.grain.name}' AS grain", "ogc_fid", "bimode"
        )

    features, runs = run_concurrently(
        spark,
        lambda: union_by_name(
            for_each_family(spark, sources, study, build_classified_features)
        ),
        lambda: checkpoint(compute_pixel_runs(union_boundaries(sources), max_zoom)),
    )
    store = Store(spark, output)
    tiles = store.table("map_tiles", "layer").write(render_tiles(features, runs))
    if as_files:
        tile_files = tiles.selectExpr(
            "concat_ws('/', layer, zoom, tile_x, tile_y) || '.png' AS name",
            "png AS content",
        )
        with store.new_export("tiles") as folder:
            files.write_from_tasks(tile_files, folder)
    return tiles
