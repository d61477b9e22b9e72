"""County adjacency and contiguous regions of counties in the same class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.adjacency import (
    find_shape_contacts,
    shape_id,
    find_touching_shapes,
)
from ninefold.operators.components import connected_components
from ninefold.operators.skew import join_with_salting, with_group_totals
from ninefold.plans import counties
from ninefold.runtime import checkpoint, run_concurrently
from ninefold.sources.layouts import COUNTY_LAYER_SOURCES
from ninefold.sources.tables import read_source, read_sources
from ninefold.study import DEFAULT_STUDY, Study


def find_neighbor_pairs(boundaries: DataFrame) -> DataFrame:
    """Return the pairs ``ogc_fid_a < ogc_fid_b`` of usable boundaries that touch, with their shared point count."""
    pairs = find_touching_shapes(find_shape_contacts(boundaries))
    features = checkpoint(boundaries.select(shape_id("geom"), "ogc_fid"))
    for side in ("a", "b"):
        pairs = join_with_salting(
            pairs, features.toDF(f"shape_{side}", side), [f"shape_{side}"]
        )
    return pairs.filter("shape_a != shape_b OR a < b").selectExpr(
        "least(a, b) AS ogc_fid_a", "greatest(a, b) AS ogc_fid_b", "shared_points"
    )


def assign_regions(
    features: DataFrame, contacts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Assign each ``ogc_fid`` the ``region_id`` and ``region_size`` of its connected component within ``by``.

    Features that share a contact are linked to the lowest id among them, which avoids generating every pair.
    """
    feature_contacts = features.join(contacts, "shape_id").select(
        *by, "contact", F.col("ogc_fid").alias("a")
    )
    edges = with_group_totals(feature_contacts, ["contact", *by], {"b": F.min("a")})
    components = connected_components(edges, by).withColumnRenamed("node", "ogc_fid")
    members = features.join(components, ["ogc_fid", *by], "left").select(
        *by, "ogc_fid", F.coalesce("component", "ogc_fid").alias("component")
    )
    region_aggs = {"region_id": F.min("ogc_fid"), "region_size": F.count("*")}
    return with_group_totals(members, ["component", *by], region_aggs).drop("component")


def with_shape_ids(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join county rows to their boundaries, with a ``shape_id`` in place of the geometry."""
    hashed_boundaries = boundaries.withColumn("geom", shape_id("geom"))
    return counties.with_boundaries(df, hashed_boundaries).withColumnRenamed(
        "geometry", "shape_id"
    )


@job
def county_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of county boundaries that share at least one point, including across state borders."""
    return find_neighbor_pairs(read_source(spark, data_dir, "county_boundaries"))


@job
def same_class_regions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the contiguous regions of counties in the same class on each yearly map."""
    sources = read_sources(spark, data_dir, *COUNTY_LAYER_SOURCES)
    boundaries = sources["county_boundaries"]

    def build_classified_features() -> DataFrame:
        features = with_shape_ids(
            counties.classify_years(counties.panel(sources, study)), boundaries
        )
        return checkpoint(
            features.select("year", "bimode", "ogc_fid", "shape_id").distinct()
        )

    inputs = run_concurrently(
        spark, build_classified_features, lambda: find_shape_contacts(boundaries)
    )
    return assign_regions(*inputs, by=["year", "bimode"])
