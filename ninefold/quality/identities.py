"""Source consistency checks: name and code conflicts, spelling mismatches, and county-to-state reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.names import title_case
from ninefold.jobs import job
from ninefold.operators.skew import with_group_totals
from ninefold.operators.spelling import suggest_spellings
from ninefold.plans import counties, states
from ninefold.plans.counties import COUNTY_KEY
from ninefold.runtime import checkpoint
from ninefold.sources.layouts import COUNTY_METRIC_SOURCES
from ninefold.sources.tables import read_sources
from ninefold.study import DEFAULT_STUDY, Study


@job
def county_code_conflicts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find names with multiple codes and codes with multiple names, which join metrics to the wrong boundary."""
    mappings_df = (
        counties.read_staged_deaths(spark, data_dir)
        .filter(study.covers("year"))
        .dropna(subset=["county", "geoid20"])
        .groupBy(*COUNTY_KEY, "geoid20")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("row_count"),
        )
    )
    mappings_df = with_group_totals(
        mappings_df, COUNTY_KEY, {"codes_for_name": F.count("*")}
    )
    mappings_df = with_group_totals(
        mappings_df, ["geoid20"], {"names_for_code": F.count("*")}
    )
    return mappings_df.filter("codes_for_name > 1 OR names_for_code > 1").select(
        *COUNTY_KEY,
        "geoid20",
        "codes_for_name",
        "names_for_code",
        "first_year",
        "last_year",
        "row_count",
    )


@job
def county_name_suggestions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Suggest the closest spelling within the state for each county name with no match in the unemployment table."""
    deaths_df, unemployment_df = read_sources(
        spark, data_dir, *COUNTY_METRIC_SOURCES
    ).values()
    names_df = (
        counties.stage_study_deaths(deaths_df, study)
        .select(*COUNTY_KEY)
        .dropna(subset="county")
    )
    unmatched_df = checkpoint(
        names_df.distinct().join(
            unemployment_df.select(*COUNTY_KEY).distinct(), COUNTY_KEY, "left_anti"
        )
    )
    return suggest_spellings(unmatched_df, unemployment_df, "county", by=["state"])


@job
def county_state_reconciliation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reconcile each state's published count with its county sum; the difference is suppressed or missing data."""
    county_deaths_df, state_deaths_df = read_sources(
        spark, data_dir, "county_deaths", "state_deaths"
    ).values()
    county_totals_df = (
        counties.stage_study_deaths(county_deaths_df, study)
        .distinct()
        .groupBy("state", "year")
        .agg(
            F.count("*").alias("county_rows"),
            F.count_if(F.isnull("deaths")).alias("unknown_rows"),
            F.zeroifnull(F.sum("deaths")).alias("county_suicides"),
        )
    )
    state_totals_df = (
        states.clean_study_deaths(state_deaths_df, study)
        .groupBy(F.col("state").alias("title"), "year")
        .agg(F.max("deaths").alias("state_suicides"))
    )
    return (
        county_totals_df.withColumn("title", title_case("state"))
        .join(state_totals_df, ["title", "year"], "left")
        .selectExpr(
            *county_totals_df.columns,
            "state_suicides",
            "state_suicides - county_suicides AS unaccounted",
        )
    )
