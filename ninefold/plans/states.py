"""Clean the three state metric sources, join them on state name and year, and classify states within each year.

Joins require an exact name match. The deaths and unemployment sources have inconsistent casing and are
title-cased, while population keeps its official spelling, so a name such as ``Isle of Yew`` fails to match.
`state_classes_matched_names` recovers those states by normalizing the names in every source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.cells import (
    grouped_number,
    number,
    truncate_area_code,
    whole_number,
)
from ninefold.functions.measures import percent
from ninefold.functions.names import title_case
from ninefold.jobs import job
from ninefold.operators.classify import with_bivariate_class
from ninefold.operators.panel import join_wide, unpivot_years, compute_year_changes
from ninefold.operators.skew import (
    checkpoint_with_skew_check,
    join_with_salting,
    precheck_hot_keys,
    prepare_for_skew_join,
)
from ninefold.runtime import checkpoint
from ninefold.sources.layouts import LAYOUTS, STATE_METRIC_SOURCES
from ninefold.sources.store import Store
from ninefold.sources.tables import Sources, read_source, read_sources
from ninefold.study import DEFAULT_STUDY, Study


def clean_unemployment(raw_df: DataFrame, study: Study) -> DataFrame:
    """Unpivot the wide unemployment source to ``year, state, unemployment_percent``."""
    normalized_df = raw_df.withColumn("state", title_case("state"))
    unpivoted_df = unpivot_years(
        normalized_df,
        ["state"],
        LAYOUTS["state_unemployment"].year_columns(study),
        "cell",
    )
    return unpivoted_df.select(
        "year", "state", number("cell", study.strict).alias("unemployment_percent")
    )


def clean_population(raw_df: DataFrame, study: Study) -> DataFrame:
    """Unpivot the wide population source to ``year, state, fips, population``, dropping the code's last three digits."""
    fips = truncate_area_code(whole_number("state_fips", study.strict))
    normalized_df = raw_df.withColumns({"state": F.col("state_name"), "fips": fips})
    unpivoted_df = unpivot_years(
        normalized_df,
        ["state", "fips"],
        LAYOUTS["state_population"].year_columns(study),
        "cell",
    )
    return unpivoted_df.select(
        "year", "state", "fips", whole_number("cell", study.strict).alias("population")
    )


def clean_deaths(raw_df: DataFrame, study: Study) -> DataFrame:
    """Return cleaned ``cause_name, year, state, deaths`` rows for all causes in the study period."""
    return raw_df.filter(study.covers("data_year")).select(
        "cause_name",
        F.col("data_year").alias("year"),
        title_case("state").alias("state"),
        grouped_number("deaths", study.strict).alias("deaths"),
    )


def clean_study_deaths(raw_df: DataFrame, study: Study) -> DataFrame:
    """Return cleaned ``year, state, deaths`` rows for the study's cause."""
    return (
        clean_deaths(raw_df, study)
        .filter(F.col("cause_name") == study.cause)
        .drop("cause_name")
    )


def join_keys(sources: Sources) -> dict[DataFrame, DataFrame]:
    """Map each provided state source that is joined to deaths to its join keys, for `precheck_hot_keys`."""
    key_exprs = {
        "state_population": F.col("state_name"),
        "state_unemployment": title_case("state"),
        "state_boundaries": F.col("state_name"),
    }
    return {
        df: df.select(key_exprs[name].alias("state"))
        for name, df in sources.items()
        if name in key_exprs
    }


def compute_death_rates(
    population_df: DataFrame,
    deaths_df: DataFrame,
    raw_population_df: DataFrame | None = None,
) -> DataFrame:
    """Join cleaned population and deaths, and add the deaths per 100 residents.

    Pass ``raw_population_df`` to skip key sampling when `precheck_hot_keys` has already ruled out hot keys in it.
    """
    counts_df = deaths_df.withColumnRenamed("deaths", "suicides")
    joined_df = join_with_salting(
        counts_df, population_df, ["year", "state"], source=raw_population_df
    )
    reordered_df = joined_df.select(
        *dict.fromkeys([*population_df.columns, *counts_df.columns])
    )
    return reordered_df.withColumn("suicide_percent", percent("suicides", "population"))


def with_unemployment(
    rates_df: DataFrame, raw_df: DataFrame, study: Study
) -> DataFrame:
    """Join the wide unemployment source to the output of `compute_death_rates`.

    Also adds the death rate as a percentage of the unemployment rate.
    """
    year_columns = LAYOUTS["state_unemployment"].year_columns(study)
    values_by_year = {
        year: number(column, study.strict) for year, column in year_columns.items()
    }
    normalized_df = raw_df.withColumn("state", title_case("state"))
    joined_df = join_wide(
        rates_df,
        normalized_df,
        ["state"],
        values_by_year,
        "unemployment_percent",
        source=raw_df,
    )
    return joined_df.withColumn(
        "suicide_unemployment_ratio_percent",
        percent("suicide_percent", "unemployment_percent"),
    )


def panel(sources: Sources, study: Study) -> DataFrame:
    """Build the panel of all measures for each state and year present in all three raw sources."""
    precheck_hot_keys(join_keys(sources))
    population_df = sources["state_population"]
    rates_df = compute_death_rates(
        clean_population(population_df, study),
        clean_study_deaths(sources["state_deaths"], study),
        population_df,
    )
    return with_unemployment(rates_df, sources["state_unemployment"], study)


def classify_years(figures: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Add a bivariate class to each `panel` row, ranking states within each ``by`` group (by default, each year)."""
    tiebreakers = ["state", "fips", "population", "suicides", "unemployment_percent"]
    return with_bivariate_class(
        figures, "unemployment_percent", "suicide_percent", by, tiebreakers
    )


def changes(figures: DataFrame) -> DataFrame:
    """Compute the year-over-year change in both measures of a `panel`."""
    changes_df = compute_year_changes(
        figures,
        ["state"],
        keep=["fips"],
        carry=["population", "suicides"],
        subtract=["suicide_percent", "unemployment_percent"],
    )
    return changes_df.select(
        "year_from", "year_to", *changes_df.drop("year_from", "year_to").columns
    )


def classify_changes(differences: DataFrame) -> DataFrame:
    """Add a bivariate class to each `changes` row, ranking states within each year pair."""
    tiebreakers = [
        "state",
        "fips",
        "population_from",
        "population_to",
        "suicides_from",
        "suicides_to",
    ]
    return with_bivariate_class(
        differences,
        "unemployment_percent_diff",
        "suicide_percent_diff",
        ["year_to"],
        tiebreakers,
    )


def with_boundaries(rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join rows to boundaries on exact state name, returning one map feature per match."""
    geometries_df = boundaries.selectExpr(
        "ogc_fid", "geom AS geometry", "fid", "state_name AS state"
    )
    features_df = join_with_salting(rows, geometries_df, ["state"], source=boundaries)
    return features_df.select("ogc_fid", "geometry", "fid", *rows.columns)


def store_annual_classes(
    store: Store, classes_df: DataFrame, study: Study
) -> DataFrame:
    """Write the annual classes partitioned by year and sorted by state, and read them back."""
    # Checkpoint first: orderBy samples its input before sorting, which would otherwise run the ranking twice.
    return store.write_years(
        "state_annual_classes",
        checkpoint(classes_df).orderBy("year", "state"),
        study.years,
    )


def store_change_classes(
    store: Store, classes_df: DataFrame, study: Study
) -> DataFrame:
    """Write the change classes partitioned by ``year_to``, and read them back."""
    return store.write_years(
        "state_change_classes", classes_df, study.change_years, "year_to"
    )


def read_panel(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read the state sources from ``data_dir`` and build their `panel`."""
    return panel(read_sources(spark, data_dir, *STATE_METRIC_SOURCES), study)


@job
def state_unemployment_by_year(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Unpivot the wide state unemployment source and write one row per state and year."""
    unemployment_df = clean_unemployment(
        read_source(spark, data_dir, "state_unemployment"), study
    )
    return Store(spark, output).write_years(
        "state_unemployment_by_year", unemployment_df, study.years
    )


@job
def state_population_by_year(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Unpivot the wide population source and write one row per state and year, with the state FIPS code."""
    population_df = clean_population(
        read_source(spark, data_dir, "state_population"), study
    )
    return Store(spark, output).write_years(
        "state_population_by_year", population_df, study.years
    )


@job
def state_suicides_by_year(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write the state death counts for the study's cause and years, with names normalized and counts parsed."""
    deaths_df = clean_study_deaths(read_source(spark, data_dir, "state_deaths"), study)
    return Store(spark, output).write_years(
        "state_suicides_by_year", deaths_df, study.years
    )


@job
def state_suicide_rates(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write each state's annual deaths per 100 residents."""
    population_df, deaths_df = read_sources(
        spark, data_dir, "state_population", "state_deaths"
    ).values()
    rates_df = compute_death_rates(
        clean_population(population_df, study), clean_study_deaths(deaths_df, study)
    )
    return Store(spark, output).write_years(
        "state_suicide_rates", rates_df, study.years
    )


@job
def state_annual_classes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Assign each state one of nine classes per year, based on its unemployment and death rate tertiles."""
    return store_annual_classes(
        Store(spark, output), classify_years(read_panel(spark, data_dir, study)), study
    )


@job
def state_change_classes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Assign each state one of nine classes per year pair, based on the year-over-year change in both measures."""
    classes_df = classify_changes(
        changes(
            checkpoint_with_skew_check(read_panel(spark, data_dir, study), ["state"])
        )
    )
    return store_change_classes(Store(spark, output), classes_df, study)


@job
def all_cause_classes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Classify the states for every cause of death in one pass, and write the classes partitioned by cause and year."""
    population_df, deaths_df, unemployment_df = read_sources(
        spark, data_dir, *STATE_METRIC_SOURCES
    ).values()
    deaths_with_cause_df = clean_deaths(deaths_df, study).filter(
        F.col("cause_name").isNotNull()
    )
    rates_df = compute_death_rates(
        clean_population(population_df, study), deaths_with_cause_df
    )
    panel_df = with_unemployment(rates_df, unemployment_df, study)
    classes_df = classify_years(panel_df, by=["cause_name", "year"]).selectExpr(
        "cause_name",
        "year",
        "state",
        "fips",
        "population",
        "suicides AS deaths",
        "suicide_percent AS death_percent",
        "unemployment_percent",
        "suicide_unemployment_ratio_percent AS ratio_percent",
        "bimode",
    )
    # Partition paths cannot hold arbitrary text, so use a slug plus a hash to avoid collisions; cause_name keeps the original.
    cause_slug = F.left(F.regexp_replace("cause_name", "[^A-Za-z0-9]", "_"), F.lit(100))
    partition_value = F.concat_ws(
        "-", cause_slug, F.left(F.sha2("cause_name", 256), F.lit(16))
    )
    table = Store(spark, output).table("all_cause_classes", "cause", "year")
    return table.write(classes_df.withColumn("cause", partition_value)).drop("cause")


@job
def state_classes_matched_names(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify the states after trimming and title-casing the state names in every source.

    Names that differ only in case or padding then match in the joins. ``has_boundary`` indicates
    whether the normalized name has a matching boundary.
    """
    sources = read_sources(spark, data_dir, *STATE_METRIC_SOURCES, "state_boundaries")
    for source_name, df in sources.items():
        name_column = (
            "state_name" if "state_name" in LAYOUTS[source_name].columns else "state"
        )
        sources[source_name] = df.withColumn(
            name_column, title_case(F.trim(name_column))
        )
    classes_df = classify_years(panel(sources, study))
    boundary_states_df = (
        sources["state_boundaries"]
        .selectExpr("state_name AS state", "true AS has_boundary")
        .distinct()
    )
    return (
        classes_df.join(prepare_for_skew_join(boundary_states_df), "state", "left")
        .select(*classes_df.columns, "has_boundary")
        .fillna(False)
    )
