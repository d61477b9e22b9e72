"""Audit the pipeline's joins for dropped rows and for duplicate keys that cause fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.panel import union_by_name
from ninefold.operators.skew import prepare_for_skew_join
from ninefold.plans import counties, states
from ninefold.plans.counties import COUNTY_KEY
from ninefold.sources.layouts import COUNTY_METRIC_SOURCES, STATE_METRIC_SOURCES
from ninefold.sources.store import Store
from ninefold.sources.tables import Sources, read_sources
from ninefold.study import DEFAULT_STUDY, Study


def lost_county_rows(
    staged_df: DataFrame, unemployment_df: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Return the staged rows dropped by a join, with ``lost_at`` set to ``unemployment`` or ``boundary``."""
    names_df = unemployment_df.selectExpr(
        *COUNTY_KEY, "true AS has_unemployment"
    ).distinct()
    codes_df = (
        counties.parse_boundary_codes(boundaries_df)
        .selectExpr("geoid20", "true AS has_boundary")
        .distinct()
    )
    lost_at = F.when(F.isnull("has_unemployment"), "unemployment").when(
        F.isnull("has_boundary"), "boundary"
    )
    joined_df = staged_df.join(
        prepare_for_skew_join(names_df), COUNTY_KEY, "left"
    ).join(prepare_for_skew_join(codes_df), "geoid20", "left")
    return joined_df.select(*staged_df.columns, lost_at.alias("lost_at")).filter(
        F.col("lost_at").isNotNull()
    )


def _build_state_join_inputs(sources: Sources, study: Study) -> dict[str, DataFrame]:
    return {
        "state_population_by_year": states.clean_population(
            sources["state_population"], study
        ),
        "state_suicides_by_year": states.clean_study_deaths(
            sources["state_deaths"], study
        ),
        "state_unemployment_by_year": states.clean_unemployment(
            sources["state_unemployment"], study
        ),
    }


@job
def state_join_losses(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List each state and year that appears in a source but is dropped by a join, with the first source missing it."""
    sources = read_sources(spark, data_dir, *STATE_METRIC_SOURCES, "state_boundaries")
    count_cols = ["population_rows", "suicide_rows", "unemployment_rows"]
    input_dfs = _build_state_join_inputs(sources, study).values()
    tagged_df = union_by_name(
        [
            df.selectExpr("state", "year", f"1 AS {count_col}")
            for count_col, df in zip(count_cols, input_dfs)
        ]
    )
    source_counts_df = (
        tagged_df.dropna(subset="state")
        .groupBy("state", "year")
        .agg(*(F.count(c).alias(c) for c in count_cols))
    )
    boundary_counts_df = (
        sources["state_boundaries"].groupBy(F.col("state_name").alias("state")).count()
    )
    lost_at = F.expr("""CASE 0
            WHEN population_rows THEN 'population'
            WHEN suicide_rows THEN 'suicides'
            WHEN unemployment_rows THEN 'unemployment'
            WHEN boundary_rows THEN 'boundary'
        END""")
    return (
        source_counts_df.join(boundary_counts_df, "state", "left")
        .select(*source_counts_df.columns, F.zeroifnull("count").alias("boundary_rows"))
        .withColumn("lost_at", lost_at)
        .filter(F.col("lost_at").isNotNull())
    )


@job
def county_join_losses(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Count the county rows and deaths dropped by the joins per state and year, and write the dropped rows."""
    deaths_df, unemployment_df, boundaries_df = read_sources(
        spark, data_dir, *COUNTY_METRIC_SOURCES, "county_boundaries"
    ).values()
    staged_df = counties.stage_study_deaths(deaths_df, study)
    unmatched_df = (
        Store(spark, output)
        .table("lost_county_rows")
        .write(lost_county_rows(staged_df, unemployment_df, boundaries_df))
    )
    # Derive the totals from the source and the persisted unmatched rows so the joins run only once.
    source_row_count = F.count_if(F.isnull("lost_at"))
    return (
        union_by_name(
            [
                staged_df.select("state", "year"),
                unmatched_df.select("state", "year", "lost_at", "deaths"),
            ]
        )
        .groupBy("state", "year")
        .agg(
            source_row_count.alias("source_rows"),
            F.count_if(F.col("lost_at") == "unemployment").alias(
                "no_unemployment_rows"
            ),
            F.count_if(F.col("lost_at") == "boundary").alias("no_boundary_rows"),
            (source_row_count - F.count("lost_at")).alias("mapped_rows"),
            F.zeroifnull(F.sum("deaths")).alias("lost_suicides"),
        )
    )


@job
def repeated_keys(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find duplicate join keys. A ``version_count`` of 1 means exact duplicates; more means conflicting rows."""
    sources = read_sources(
        spark, data_dir, *STATE_METRIC_SOURCES, *COUNTY_METRIC_SOURCES
    )
    input_dfs = {
        **_build_state_join_inputs(sources, study),
        "county_unemployment_by_year": counties.clean_unemployment(
            sources["county_unemployment"], study
        ),
        "county_deaths_staging": counties.stage_study_deaths(
            sources["county_deaths"], study
        ),
    }
    duplicate_dfs = []
    for name, df in input_dfs.items():
        key_cols = [column for column in (*COUNTY_KEY, "year") if column in df.columns]
        versions_df = df.dropna(subset=key_cols).groupBy(*df.columns).count()
        key_counts_df = versions_df.groupBy(*key_cols).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("version_count")
        )
        duplicate_dfs.append(
            key_counts_df.filter("row_count > 1").withColumn("source_name", F.lit(name))
        )
    return union_by_name(duplicate_dfs).select(
        "source_name", *COUNTY_KEY, "year", "row_count", "version_count"
    )


@job
def county_year_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List each county's missing study years, with the previous and next years that have data."""
    deaths_df, unemployment_df = read_sources(
        spark, data_dir, *COUNTY_METRIC_SOURCES
    ).values()
    county_years_df = (
        counties.stage_study_deaths(deaths_df, study)
        .groupBy(*COUNTY_KEY)
        .agg(F.collect_set("year").alias("years"))
        .join(unemployment_df.select(*COUNTY_KEY).distinct(), COUNTY_KEY)
    )
    gaps_df = county_years_df.withColumn(
        "missing_year", F.explode(F.array_except(F.lit(list(study.years)), "years"))
    )
    return gaps_df.selectExpr(
        *COUNTY_KEY,
        "missing_year",
        "array_max(filter(years, year -> year < missing_year)) AS previous_year",
        "array_min(filter(years, year -> year > missing_year)) AS next_year",
    )
