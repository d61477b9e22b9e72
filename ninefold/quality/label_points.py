"""Point-in-polygon checks on county label points. Joins on name and code cannot detect a misplaced geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.cells import number
from ninefold.jobs import job
from ninefold.operators.adjacency import shape_id
from ninefold.operators.containment import find_containing_shapes
from ninefold.operators.skew import prepare_for_skew_join
from ninefold.plans.layers import COUNTIES, GRAINS, union_boundaries
from ninefold.runtime import checkpoint
from ninefold.sources.layouts import BOUNDARY_SOURCES
from ninefold.sources.tables import Sources, read_sources

_POINT_COLUMNS = ["lon", "lat"]


def match_label_points(sources: Sources) -> DataFrame:
    """For each county boundary and ``grain``, count and identify the usable boundaries containing its label point.

    ``match_fid`` is the county's own ID if its own boundary contains the point, otherwise the smallest matching ID.
    ``match_count`` is null for a missing or malformed point. Shapes and points are deduplicated before testing.
    """
    coordinates = (number("intptlon20").alias("lon"), number("intptlat20").alias("lat"))
    labels_df = checkpoint(
        sources[COUNTIES.boundary_source].select(
            "ogc_fid", shape_id("geom"), *coordinates
        )
    )
    boundaries_df = (
        union_boundaries(sources)
        .filter("geom IS NOT NULL")
        .select("*", shape_id("geom"))
    )
    shapes_df = boundaries_df.select("shape_id", "geom").distinct()
    containment_df = checkpoint(
        find_containing_shapes(labels_df.select(*_POINT_COLUMNS).distinct(), shapes_df)
    )

    shape_counts_df = boundaries_df.groupBy("shape_id", "grain").agg(
        F.count("*").alias("copies"), F.min("ogc_fid").alias("first")
    )
    matches_df = (
        containment_df.join(prepare_for_skew_join(shape_counts_df), "shape_id")
        .groupBy(*_POINT_COLUMNS, "grain")
        .agg(F.sum("copies").alias("copies"), F.min("first").alias("first"))
    )
    return (
        labels_df.join(
            containment_df.withColumn("is_inside_own", F.lit(True)),
            [*_POINT_COLUMNS, "shape_id"],
            "left",
        )
        .withColumn("grain", F.explode(F.lit([grain.name for grain in GRAINS])))
        .join(prepare_for_skew_join(matches_df), [*_POINT_COLUMNS, "grain"], "left")
        .selectExpr(
            "ogc_fid",
            "grain",
            "if(lon IS NULL OR lat IS NULL, NULL, zeroifnull(copies)) AS match_count",
            f"if(is_inside_own AND grain = '{COUNTIES.name}', ogc_fid, first) AS match_fid",
        )
    )


@job
def locate_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the county and state boundaries that contain each county's label point, to catch misplaced shapes."""
    return match_label_points(read_sources(spark, data_dir, *BOUNDARY_SOURCES))
