"""County metrics: join deaths to unemployment by name, and classify counties within each state and year.

County names are not unique across states, so the county key is always the state and name together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.cells import number, whole_number
from ninefold.functions.measures import percent
from ninefold.functions.names import before_comma
from ninefold.jobs import job
from ninefold.operators.classify import with_bivariate_class
from ninefold.operators.panel import join_wide, unpivot_years, compute_year_changes
from ninefold.operators.skew import checkpoint_with_skew_check, join_with_salting
from ninefold.sources.layouts import COUNTY_ATTRIBUTES, COUNTY_METRIC_SOURCES, LAYOUTS
from ninefold.sources.store import Store
from ninefold.sources.tables import Sources, read_source, read_sources
from ninefold.study import DEFAULT_STUDY, Study

COUNTY_KEY = ["state", "county"]
STAGED_COLUMNS = [
    *COUNTY_KEY,
    "geoid20",
    "year",
    "injury_intent",
    "deaths",
    "population",
]
MEASURES = ["unemployment_percent", "suicide_percent"]


def stage_deaths(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the raw columns and strip the state suffix from county names. Suppressed counts become null, never 0."""
    return raw_df.select(
        "state",
        before_comma("county").alias("county"),
        whole_number("county_code").alias("geoid20"),
        F.col("data_year").alias("year"),
        "injury_intent",
        whole_number("deaths").alias("deaths"),
        whole_number("population").alias("population"),
        *keep,
    )


def is_in_study(study: Study) -> Column:
    """Return a predicate for staged rows that match the study's injury intent and years."""
    return (F.col("injury_intent") == study.county_intent) & study.covers("year")


def stage_study_deaths(raw_df: DataFrame, study: Study) -> DataFrame:
    """Apply `stage_deaths` and filter to the study's injury intent and years."""
    return stage_deaths(raw_df).filter(is_in_study(study))


def clean_unemployment(raw_df: DataFrame, study: Study) -> DataFrame:
    """Unpivot the wide source into ``state, county, year, unemployment_percent``."""
    long_df = unpivot_years(
        raw_df, COUNTY_KEY, LAYOUTS["county_unemployment"].year_columns(study), "cell"
    )
    return long_df.select(
        *COUNTY_KEY, "year", number("cell").alias("unemployment_percent")
    )


def join_keys(sources: Sources) -> dict[DataFrame, DataFrame]:
    """Map each given county source that deaths are joined to onto its join keys, for `precheck_hot_keys`."""
    key_cols = {
        "county_unemployment": COUNTY_KEY,
        "county_boundaries": [whole_number("geoid20").alias("_code")],
    }
    return {
        table: table.select(*key_cols[name])
        for name, table in sources.items()
        if name in key_cols
    }


def compute_death_rates(
    staged_deaths: DataFrame, raw_unemployment: DataFrame, study: Study
) -> DataFrame:
    """Filter staged deaths (batch or streaming) to the study, and add unemployment and deaths per 100 residents."""
    deaths = staged_deaths.filter(is_in_study(study)).selectExpr(
        *COUNTY_KEY, "geoid20", "year", "deaths AS suicides", "population"
    )
    year_values = {
        year: number(column)
        for year, column in LAYOUTS["county_unemployment"].year_columns(study).items()
    }
    joined = join_wide(
        deaths,
        raw_unemployment,
        COUNTY_KEY,
        year_values,
        "unemployment_percent",
        source=raw_unemployment,
    )
    return joined.withColumn("suicide_percent", percent("suicides", "population"))


def panel(sources: Sources, study: Study) -> DataFrame:
    """Return the unemployment and suicide rates for every county and year present in both raw sources."""
    return compute_death_rates(
        stage_deaths(sources["county_deaths"]), sources["county_unemployment"], study
    )


def classify_years(
    rates: DataFrame, by: Sequence[str] = ("state", "year")
) -> DataFrame:
    """Add a bivariate class to each `panel` row, relative to the counties in the same state and year."""
    tiebreakers = [
        column
        for column in (*COUNTY_KEY, "geoid20", "suicides", "population")
        if column not in by
    ]
    return with_bivariate_class(rates, *MEASURES, by, tiebreakers)


def build_annual_classes(rates: DataFrame, study: Study) -> DataFrame:
    """Return `classify_years` in the published schema, including the study's injury intent."""
    intent = F.lit(study.county_intent).alias("injury_intent")
    classes = classify_years(rates)
    return classes.select(
        *COUNTY_KEY,
        "geoid20",
        "year",
        intent,
        "suicides",
        "population",
        *MEASURES,
        "bimode",
    )


def changes(rates: DataFrame, span: int = 1) -> DataFrame:
    """Compute the change in both `panel` rates over ``span`` years, keeping the earlier year's county code."""
    diff_cols = ["suicide_percent", "unemployment_percent"]
    return compute_year_changes(
        rates,
        COUNTY_KEY,
        keep=["geoid20"],
        carry=["suicides"],
        subtract=diff_cols,
        span=span,
    )


def classify_changes(differences: DataFrame) -> DataFrame:
    """Add a bivariate class to each `changes` row, relative to the counties in the same state and year pair."""
    tiebreakers = [
        "county",
        "geoid20",
        "suicides_from",
        "suicides_to",
        "suicide_percent_diff",
    ]
    by = ["state", "year_to"]
    return with_bivariate_class(
        differences,
        "unemployment_percent_diff",
        "suicide_percent_diff",
        by,
        tiebreakers,
    )


def parse_boundary_codes(boundaries: DataFrame) -> DataFrame:
    """Return ``ogc_fid, geoid20`` with a numeric code, so ``06001`` matches 6001. Malformed codes become null."""
    return boundaries.select("ogc_fid", whole_number("geoid20").alias("geoid20"))


def with_boundaries(rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join boundaries on county code, giving one map feature per match. ``geoid20`` becomes the boundary's string code."""
    shapes = boundaries.select(
        whole_number("geoid20").alias("_code"),
        "ogc_fid",
        F.col("geom").alias("geometry"),
        *COUNTY_ATTRIBUTES,
    )
    keyed_df = rows.withColumnRenamed("geoid20", "_code").drop("injury_intent")
    features = join_with_salting(keyed_df, shapes, ["_code"], source=boundaries)
    return features.select(
        *(
            column
            for column in (*shapes.columns, *keyed_df.columns)
            if column != "_code"
        )
    )


def write_annual_classes(store: Store, classes: DataFrame, study: Study) -> DataFrame:
    """Write the annual classes by year, and read them back."""
    return store.write_years("county_annual_classes", classes, study.years)


def write_change_classes(store: Store, classes: DataFrame, study: Study) -> DataFrame:
    """Write the change classes by year pair, and read them back."""
    return store.write_years(
        "county_change_classes", classes, study.change_years, "year_to"
    )


def read_staged_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county deaths source from ``data_dir`` and apply `stage_deaths`."""
    return stage_deaths(read_source(spark, data_dir, "county_deaths"))


@job
def county_deaths_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all raw county death rows to staging, with typed columns and county names normalized for joins."""
    return (
        Store(spark, output)
        .table("county_deaths_staging")
        .write(read_staged_deaths(spark, data_dir))
    )


@job
def county_unemployment_by_year(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Unpivot the wide county unemployment source and write one row per county and year."""
    rows = clean_unemployment(
        read_source(spark, data_dir, "county_unemployment"), study
    )
    return Store(spark, output).write_years(
        "county_unemployment_by_year", rows, study.years
    )


@job
def county_suicide_rates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each county's annual deaths per 100 residents, joined to its unemployment rate."""
    return panel(read_sources(spark, data_dir, *COUNTY_METRIC_SOURCES), study)


@job
def county_annual_classes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Assign each county to one of nine classes per year, relative to the other counties in its state."""
    classes = build_annual_classes(county_suicide_rates(spark, data_dir, study), study)
    return write_annual_classes(Store(spark, output), classes, study)


@job
def county_change_classes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Assign each county to one of nine classes per year pair, based on the change in both rates."""
    classes = classify_changes(
        changes(
            checkpoint_with_skew_check(
                county_suicide_rates(spark, data_dir, study), COUNTY_KEY
            )
        )
    )
    return write_change_classes(Store(spark, output), classes, study)
