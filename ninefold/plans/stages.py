"""Materialize every intermediate stage of the atlas as a table, for analysts who need data rather than maps.

Downstream stages read the materialized output of upstream stages, so no join or ranking is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.panel import union_by_name
from ninefold.operators.skew import checkpoint_with_skew_check, precheck_hot_keys
from ninefold.plans import counties, states
from ninefold.plans.layers import (
    COUNTY_ANNUAL,
    COUNTY_CHANGE,
    STATE_ANNUAL,
    STATE_CHANGE,
    LayerFamily,
    write_catalog,
)
from ninefold.runtime import map_concurrently, run_concurrently
from ninefold.sources.layouts import ATLAS_SOURCES, CATALOG
from ninefold.sources.store import Store
from ninefold.sources.tables import Sources, read_sources, require_columns
from ninefold.study import DEFAULT_STUDY, Study

ANNUAL_STAGES = (
    "state_population_by_year",
    "state_suicides_by_year",
    "state_unemployment_by_year",
    "state_suicide_rates",
    "state_annual_classes",
    "state_annual_layers",
    "county_annual_classes",
    "county_annual_layers",
)
CHANGE_STAGES = (
    "state_change_classes",
    "state_change_layers",
    "county_change_classes",
    "county_change_layers",
)


def write_stages(sources: Sources, store: Store, study: Study = DEFAULT_STUDY) -> None:
    """Overwrite all stage tables and the layer catalog."""
    require_columns(sources, study)
    precheck_hot_keys(states.join_keys(sources) | counties.join_keys(sources))
    map_concurrently(
        store.spark,
        lambda write_fn: write_fn(sources, store, study),
        [_write_state_stages, _write_county_stages],
    )
    write_catalog(store, sources[CATALOG], study)


def count_stage_rows(store: Store, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count the stored rows per stage and year, including zero counts. Change stages are counted by ``year_to``."""

    def read_stage_rows(stage: str) -> DataFrame:
        year_column = "year_to" if stage in CHANGE_STAGES else "year"
        return (
            store.table(stage)
            .read()
            .selectExpr(f"'{stage}' AS stage", f"{year_column} AS year", "1 AS stored")
        )

    def build_zero_counts(stages: tuple[str, ...], years: range) -> DataFrame:
        stages_df = store.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(stages))).alias("stage")
        )
        return stages_df.withColumn("year", F.explode(F.lit(list(years)))).withColumn(
            "stored", F.lit(0)
        )

    stage_dfs = map_concurrently(
        store.spark, read_stage_rows, [*ANNUAL_STAGES, *CHANGE_STAGES]
    )
    combined_df = union_by_name(
        [
            *stage_dfs,
            build_zero_counts(ANNUAL_STAGES, study.years),
            build_zero_counts(CHANGE_STAGES, study.change_years),
        ]
    )
    return combined_df.groupBy("stage", "year").agg(F.sum("stored").alias("row_count"))


def _write_state_stages(sources: Sources, store: Store, study: Study) -> None:
    cleaned_dfs = {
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
    population_df, deaths_df, _ = map_concurrently(
        store.spark,
        lambda stage: store.write_years(stage, cleaned_dfs[stage], study.years),
        cleaned_dfs,
    )
    joined_df = states.compute_death_rates(
        population_df, deaths_df, sources["state_population"]
    )
    rates_df = store.write_years("state_suicide_rates", joined_df, study.years)
    panel_df = checkpoint_with_skew_check(
        states.with_unemployment(rates_df, sources["state_unemployment"], study),
        ["state"],
    )

    def write_annual_stages() -> None:
        classes_df = states.store_annual_classes(
            store, STATE_ANNUAL.classes(panel_df), study
        )
        _write_layers(STATE_ANNUAL, classes_df, sources, store, study)

    def write_change_stages() -> None:
        classes_df = states.store_change_classes(
            store, STATE_CHANGE.classes(panel_df), study
        )
        _write_layers(STATE_CHANGE, classes_df, sources, store, study)

    run_concurrently(store.spark, write_annual_stages, write_change_stages)


def _write_county_stages(sources: Sources, store: Store, study: Study) -> None:
    panel_df = checkpoint_with_skew_check(
        counties.panel(sources, study), counties.COUNTY_KEY
    )

    def write_annual_stages() -> None:
        classes_df = counties.write_annual_classes(
            store, counties.build_annual_classes(panel_df, study), study
        )
        _write_layers(COUNTY_ANNUAL, classes_df, sources, store, study)

    def write_change_stages() -> None:
        classes_df = counties.write_change_classes(
            store, COUNTY_CHANGE.classes(panel_df), study
        )
        _write_layers(COUNTY_CHANGE, classes_df, sources, store, study)

    run_concurrently(store.spark, write_annual_stages, write_change_stages)


def _write_layers(
    family: LayerFamily,
    classes_df: DataFrame,
    sources: Sources,
    store: Store,
    study: Study,
) -> None:
    family.write(store, family.features(classes_df, sources, study), study)


@job
def build_stage_tables(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write all twelve stage tables and the layer catalog, without colours, and return row counts per stage and year."""
    store = Store(spark, output)
    write_stages(read_sources(spark, data_dir, *ATLAS_SOURCES), store, study)
    return count_stage_rows(store, study)
