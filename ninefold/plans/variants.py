"""Alternative county classifications: nationwide, pooled, over the full study period, or by fixed thresholds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.classes import class_label, fill_color, tile_by_thresholds
from ninefold.functions.measures import percent
from ninefold.jobs import job
from ninefold.operators.classify import with_bivariate_class, with_tiles
from ninefold.operators.ranking import exact_quantiles
from ninefold.operators.skew import join_summary
from ninefold.plans import counties
from ninefold.plans.counties import COUNTY_KEY, MEASURES, county_suicide_rates
from ninefold.runtime import checkpoint
from ninefold.study import DEFAULT_STUDY, Study


@job
def national_county_classes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify counties across all states, producing one nationwide map per year."""
    return counties.classify_years(
        county_suicide_rates(spark, data_dir, study), by=["year"]
    )


@job
def county_rate_quintiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, tiles: int = 5
) -> DataFrame:
    """Bucket counties nationwide into exact equal-count tiles by death rate, per injury intent and year."""
    staged_df = counties.read_staged_deaths(spark, data_dir)
    rates_df = staged_df.filter(
        F.col("injury_intent").isNotNull() & study.covers("year")
    ).withColumn("death_percent", percent("deaths", "population"))
    tiebreakers = [*COUNTY_KEY, "geoid20", "deaths", "population"]
    return with_tiles(
        rates_df,
        {"tile": "death_percent"},
        ["year", "injury_intent"],
        tiebreakers,
        tiles,
    )


@job
def county_span_change_classes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each county within its state by its change between the first and last study years."""
    endpoints_df = county_suicide_rates(spark, data_dir, study).filter(
        F.col("year").isin(study.first_year, study.last_year)
    )
    return counties.classify_changes(
        counties.changes(
            checkpoint(endpoints_df), span=study.last_year - study.first_year
        )
    )


@job
def pooled_county_classes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each county within its state, pooling all years to stabilize the rates of small counties."""
    valid_df = county_suicide_rates(spark, data_dir, study).filter(
        "suicides IS NOT NULL AND unemployment_percent IS NOT NULL AND population > 0"
    )
    totals_df = valid_df.groupBy(*COUNTY_KEY).agg(
        F.count_distinct("year").cast("int").alias("year_count"),
        F.sum("suicides").alias("suicides"),
        F.sum("population").alias("person_years"),
        # Round to nine decimals so that equal means tie regardless of floating-point summation order.
        F.round(F.avg("unemployment_percent"), 9).alias("unemployment_percent"),
    )
    pooled_df = totals_df.select(
        *COUNTY_KEY,
        "year_count",
        "suicides",
        "person_years",
        percent("suicides", "person_years").alias("suicide_percent"),
        "unemployment_percent",
    )
    return with_bivariate_class(pooled_df, *MEASURES, by=["state"], ties=["county"])


@job
def fixed_break_classes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify and color all years by each state's first-year tertiles, so colors are comparable across years."""
    rates_df = checkpoint(
        county_suicide_rates(spark, data_dir, study).drop("suicides", "population")
    )
    baseline_df = rates_df.filter(F.col("year") == study.first_year).unpivot(
        "state", MEASURES, "measure", "value"
    )
    tertiles = {"lower": Fraction(1, 3), "upper": Fraction(2, 3)}
    thresholds_df = (
        exact_quantiles(baseline_df, "value", ["state", "measure"], tertiles)
        .groupBy("state")
        .agg(
            *(
                F.max(F.when(F.col("measure") == measure, F.col(bound))).alias(
                    f"{measure}_{bound}"
                )
                for measure in MEASURES
                for bound in tertiles
            )
        )
    )
    tiles = (
        tile_by_thresholds(
            measure, F.col(f"{measure}_lower"), F.col(f"{measure}_upper")
        )
        for measure in MEASURES
    )
    classes_df = join_summary(rates_df, thresholds_df, ["state"]).select(
        *rates_df.columns, class_label(*tiles).alias("bimode")
    )
    return classes_df.withColumn("fill_color", fill_color("bimode"))
