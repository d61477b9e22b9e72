"""Estimate the uncertainty of each county's class. With few deaths, random variation can span all three tertiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.classes import split_class_label, tile_by_thresholds
from ninefold.functions.measures import Z_95
from ninefold.jobs import job
from ninefold.operators.skew import with_group_totals
from ninefold.plans.counties import COUNTY_KEY, classify_years, county_suicide_rates
from ninefold.study import DEFAULT_STUDY, Study


def poisson_confidence_interval(count_col: str) -> tuple[Column, Column]:
    """Return the 95% confidence interval for the mean of a Poisson count, using Byar's approximation."""

    def byar_bound(events: Column, z: float) -> Column:
        return F.when(
            events > 0,
            events * F.pow(1 - 1 / (9 * events) + z / (3 * F.sqrt(events)), 3),
        ).otherwise(0.0)

    observed = F.col(count_col).cast("double")
    return byar_bound(observed, -Z_95), byar_bound(observed + 1, Z_95)


def compute_tile_intervals(classified_df: DataFrame) -> DataFrame:
    """Return the death rate's confidence interval and the tertile at each bound, for counties with a known count.

    A bound's tertile is the one the county would get with that rate, among the other counties in its state and year.
    """
    _, tile = split_class_label("bimode")
    # Suppressed counts rank below every known rate.
    rate = F.coalesce("suicide_percent", F.lit(-math.inf))
    boundary_aggs, thresholds = {}, []
    for boundary in (1, 2):
        boundary_aggs[f"top_of_{boundary}"] = F.max(F.when(tile <= boundary, rate))
        boundary_aggs[f"next_after_{boundary}"] = F.min(F.when(tile > boundary, rate))
        # To stay above a boundary a county must exceed the highest rate below it; to move up, the lowest rate above it.
        threshold = F.when(tile > boundary, F.col(f"top_of_{boundary}")).otherwise(
            F.col(f"next_after_{boundary}")
        )
        thresholds.append(F.coalesce(threshold, F.lit(math.inf)))
    lower_count, upper_count = poisson_confidence_interval("suicides")
    return (
        with_group_totals(classified_df, ["state", "year"], boundary_aggs)
        .filter("suicides >= 0 AND population > 0")
        .withColumn("lower_percent", 100 * lower_count / F.col("population"))
        .withColumn("upper_percent", 100 * upper_count / F.col("population"))
        .select(
            *COUNTY_KEY,
            "year",
            "bimode",
            "suicide_percent",
            "lower_percent",
            "upper_percent",
            tile_by_thresholds("lower_percent", *thresholds).alias("lowest_tile"),
            tile_by_thresholds("upper_percent", *thresholds).alias("highest_tile"),
        )
        .withColumn("is_doubtful", F.col("lowest_tile") < F.col("highest_tile"))
    )


@job
def county_class_certainty(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the range of death-rate tertiles consistent with each county's count, and flag uncertain classes."""
    return compute_tile_intervals(
        classify_years(county_suicide_rates(spark, data_dir, study))
    )
