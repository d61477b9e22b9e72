"""Incrementally load a newly published year into the county class tables.

Classes are computed within a single year or year pair, so other years never need to be rebuilt.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.skew import checkpoint_with_skew_check
from ninefold.plans import counties
from ninefold.runtime import run_concurrently
from ninefold.sources.layouts import COUNTY_METRIC_SOURCES
from ninefold.sources.store import Store
from ninefold.sources.tables import Sources, read_sources, require_columns
from ninefold.study import DEFAULT_STUDY, Study


def write_county_classes(sources: Sources, store: Store, study: Study) -> None:
    """Run a full refresh of the county annual and change class tables for the study period."""
    rates_df = checkpoint_with_skew_check(
        counties.panel(sources, study), counties.COUNTY_KEY
    )
    run_concurrently(
        store.spark,
        lambda: counties.write_annual_classes(
            store, counties.build_annual_classes(rates_df, study), study
        ),
        lambda: counties.write_change_classes(
            store, counties.classify_changes(counties.changes(rates_df)), study
        ),
    )


def add_year(
    sources: Sources, store: Store, year: int, cause: str = DEFAULT_STUDY.cause
) -> DataFrame:
    """Write one year's classes and its changes against adjacent stored years, and return the full change table.

    Only partitions involving that year are written. They are overwritten if they already exist.
    """
    study = Study(year, year, cause)
    require_columns(sources, study)
    annual_table = store.table("county_annual_classes", "year")
    annual_table.replace_partitions(
        counties.build_annual_classes(counties.panel(sources, study), study), [(year,)]
    )

    stored_years = set(map(int, annual_table.partition_names()))
    change_partitions = [
        (year_to,)
        for year_to in (year, year + 1)
        if {year_to - 1, year_to} <= stored_years
    ]
    adjacent_years_df = annual_table.read().filter(
        F.col("year").between(year - 1, year + 1)
    )
    change_table = store.table("county_change_classes", "year_to")
    change_table.replace_partitions(
        counties.classify_changes(counties.changes(adjacent_years_df)),
        change_partitions,
    )
    return change_table.read()


@job
def add_year_incrementally(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write the county classes without the last year, load that year twice, and return the change table.

    The load is idempotent: the second run overwrites the first, so the result matches a full refresh.
    """
    sources = read_sources(spark, data_dir, *COUNTY_METRIC_SOURCES)
    store = Store(spark, output)
    write_county_classes(sources, store, replace(study, last_year=study.last_year - 1))
    add_year(sources, store, study.last_year, study.county_intent)
    return add_year(sources, store, study.last_year, study.county_intent)
