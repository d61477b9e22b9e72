"""Validate boundary geometries against the format declared in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.geometry import (
    USABLE_STATUSES,
    decode_shape,
    longitudes,
    rings,
    shape_status,
)
from ninefold.jobs import job
from ninefold.plans.layers import union_boundaries
from ninefold.sources.layouts import BOUNDARY_SOURCES
from ninefold.sources.tables import read_sources


def validate_geometries(df: DataFrame, geometry_col: str = "geom") -> DataFrame:
    """Replace a WKB column with its ``status``, a ``usable`` flag, and its polygon, ring and point counts."""
    status = F.when(F.isnull(geometry_col), "missing").otherwise(shape_status("shape"))
    validated_df = df.withColumn("shape", decode_shape(geometry_col)).withColumn(
        "status", status
    )
    return validated_df.select(
        *df.drop(geometry_col).columns,
        "status",
        F.col("status").isin(*USABLE_STATUSES).alias("usable"),
        F.array_size("shape.polygons").alias("polygon_count"),
        F.array_size(rings("shape")).alias("ring_count"),
        F.array_size(longitudes("shape")).alias("point_count"),
    )


@job
def boundary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every boundary is a closed two-dimensional MultiPolygon in longitude and latitude."""
    return validate_geometries(
        union_boundaries(read_sources(spark, data_dir, *BOUNDARY_SOURCES))
    )
