"""Bounding boxes that let a map viewer zoom to a state and find the exports covering a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.geometry import extent
from ninefold.jobs import job
from ninefold.maps.shapes import with_derived_geometry
from ninefold.operators.panel import union_by_name
from ninefold.operators.skew import prepare_for_skew_join
from ninefold.plans.layers import LayerFamily, for_each_family
from ninefold.sources.layouts import LAYER_SOURCES
from ninefold.sources.tables import read_sources
from ninefold.study import DEFAULT_STUDY, Study


def _with_figure_counts(family: LayerFamily, panel: DataFrame) -> DataFrame:
    """Add ``copies``, the number of rows that each panel row produces in the layer family.

    A year-over-year change uses the earlier row's boundary, once per matching row in the following year.
    """
    if not family.shows_change:
        return panel.withColumn("copies", F.lit(1))
    join_key = [*family.grain.area_key, "year_to"]
    next_year_counts = (
        panel.withColumnRenamed("year", "year_to")
        .groupBy(*join_key)
        .agg(F.count("*").alias("copies"))
    )
    return panel.withColumn("year_to", F.col("year") + 1).join(
        prepare_for_skew_join(next_year_counts), join_key
    )


@job
def layer_extents(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the bounding box of each state's features in each layer.

    Classification doesn't change which features a layer has, so ranking is skipped. The joins carry four
    coordinates per boundary instead of its polygons.
    """
    bbox_sources = with_derived_geometry(
        spark, read_sources(spark, data_dir, *LAYER_SOURCES), extent("shape")
    )

    def select_feature_extents(family: LayerFamily, panel: DataFrame) -> DataFrame:
        features = family.features(
            _with_figure_counts(family, panel), bbox_sources, study
        )
        return features.select("layer", "state", "copies", "geometry.*")

    return (
        union_by_name(
            for_each_family(spark, bbox_sources, study, select_feature_extents)
        )
        .groupBy("layer", "state")
        .agg(
            F.sum("copies").alias("feature_count"),
            F.sum(F.when(F.isnotnull("min_lon"), F.col("copies")).otherwise(0)).alias(
                "usable_count"
            ),
            *(F.min(bound).alias(bound) for bound in ("min_lon", "min_lat")),
            *(F.max(bound).alias(bound) for bound in ("max_lon", "max_lat")),
        )
    )
