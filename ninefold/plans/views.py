"""Output views of the classifications: filtered by year or sorted by name."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ninefold.jobs import job
from ninefold.operators.panel import select_year_pair, select_year
from ninefold.operators.ranking import POSITION, with_position
from ninefold.plans import counties, states
from ninefold.sources.store import Store
from ninefold.study import DEFAULT_STUDY, Study


def get_namespace(store: Store) -> str:
    """Return a catalog namespace unique to the store's output directory."""
    return f"ninefold_{hashlib.sha256(store.root.encode()).hexdigest()[:12]}"


@job
def county_year_view(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
    year: int = 2009,
) -> DataFrame:
    """Register the county classes as a catalog table and return one year, with the year in the column names."""
    store = Store(spark, output)
    columns = counties.county_annual_classes(spark, data_dir, study, store.root).columns
    qualified_name = store.table("county_annual_classes", "year").register(
        get_namespace(store)
    )
    return select_year(
        spark.table(qualified_name).select(*columns),
        year,
        ["suicides", "population", *counties.MEASURES],
    )


@job
def state_change_view(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
    year: int = 2009,
) -> DataFrame:
    """Write the state changes and return those from ``year`` to the next, with both years in the column names."""
    return select_year_pair(
        states.state_change_classes(spark, data_dir, study, output), year, year + 1
    )


@job
def state_panel_sorted(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Assign row numbers by state name within each year and write the files in that sort order."""
    sort_cols = [
        "state",
        "fips",
        "population",
        "suicides",
        "unemployment_percent",
        "bimode",
    ]
    classes_df = states.classify_years(
        states.read_panel(spark, data_dir, study)
    ).select("year", *sort_cols)
    numbered_df = with_position(classes_df, ["year"], sort_cols).selectExpr(
        "year", f"{POSITION} AS row_position", *sort_cols
    )
    return Store(spark, output).write_years(
        "state_panel_sorted", numbered_df.orderBy("year", "row_position"), study.years
    )
