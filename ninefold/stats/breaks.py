"""Approximate nationwide class breaks with quantile sketches, avoiding an exact ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.classes import class_label, tile_by_thresholds
from ninefold.jobs import job
from ninefold.plans.counties import MEASURES, county_suicide_rates
from ninefold.runtime import checkpoint
from ninefold.study import DEFAULT_STUDY, Study

# The relative rank error of an approximate break is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000


def compute_approx_tertiles(rates_df: DataFrame) -> DataFrame:
    """Return one row per year, with each measure's ``value_count`` and two ``breaks`` in ``<measure>_limits``."""
    return rates_df.groupBy("year").agg(
        *(
            F.struct(
                F.count(measure).alias("value_count"),
                F.percentile_approx(measure, [1 / 3, 2 / 3], _SKETCH_ACCURACY).alias(
                    "breaks"
                ),
            ).alias(f"{measure}_limits")
            for measure in MEASURES
        )
    )


@job
def approx_tertile_breaks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each year's nationwide tertile breaks for both measures from mergeable sketches, without sorting."""
    tertiles_df = compute_approx_tertiles(county_suicide_rates(spark, data_dir, study))
    map_entries = ", ".join(f"'{measure}', {measure}_limits" for measure in MEASURES)
    return (
        tertiles_df.selectExpr(
            "year", f"explode(map({map_entries})) AS (measure, limits)"
        )
        .select("year", "measure", "limits.*")
        .filter("value_count > 0")
        .selectExpr(
            "year",
            "measure",
            "value_count",
            "breaks[0] AS lower_break",
            "breaks[1] AS upper_break",
        )
    )


@job
def approx_national_classes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify all counties nationwide by approximate breaks, for a quick preview. Ties get the same tertile."""
    rates_df = checkpoint(
        county_suicide_rates(spark, data_dir, study).drop("suicides", "population")
    )
    tile_cols = {}
    for measure in MEASURES:
        breaks = F.col(f"{measure}_limits.breaks")
        tile_cols[measure.replace("_percent", "_tile")] = tile_by_thresholds(
            measure, breaks[0], breaks[1]
        )
    yearly_breaks_df = F.broadcast(compute_approx_tertiles(rates_df))
    classified_df = rates_df.join(yearly_breaks_df, "year").withColumns(tile_cols)
    return classified_df.select(
        *rates_df.columns,
        *tile_cols,
        class_label(*map(F.col, tile_cols)).alias("bimode"),
    )
