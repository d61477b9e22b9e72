"""Build map layers (classified rows joined to boundaries) and the layer catalog.

Boundaries are joined last. This keeps geometries out of the ranking step, and ensures that areas
without a boundary are still included in the classification.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.panel import union_by_name, year_suffix
from ninefold.operators.skew import checkpoint_with_skew_check, precheck_hot_keys
from ninefold.plans import counties, states
from ninefold.runtime import map_concurrently
from ninefold.sources.layouts import (
    CATALOG,
    COUNTY_METRIC_SOURCES,
    LAYOUTS,
    STATE_METRIC_SOURCES,
)
from ninefold.sources.store import Store, Table
from ninefold.sources.tables import Sources, read_source, read_sources
from ninefold.study import DEFAULT_STUDY, Study

R = TypeVar("R")


@dataclass(frozen=True)
class Grain:
    """A geographic grain (state or county), with its metric sources and the transforms that build its map features."""

    name: str
    area_key: tuple[str, ...]
    figure_sources: tuple[str, ...]
    join_keys: Callable[[Sources], dict[DataFrame, DataFrame]]
    panel: Callable[[Sources, Study], DataFrame]
    classify_years: Callable[[DataFrame], DataFrame]
    changes: Callable[[DataFrame], DataFrame]
    classify_changes: Callable[[DataFrame], DataFrame]
    with_boundaries: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def boundary_source(self) -> str:
        """The name of the source table that holds the grain's boundaries."""
        return f"{self.name}_boundaries"


STATES = Grain(
    name="state",
    area_key=("state",),
    figure_sources=STATE_METRIC_SOURCES,
    join_keys=states.join_keys,
    panel=states.panel,
    classify_years=states.classify_years,
    changes=states.changes,
    classify_changes=states.classify_changes,
    with_boundaries=states.with_boundaries,
)
COUNTIES = Grain(
    name="county",
    area_key=tuple(counties.COUNTY_KEY),
    figure_sources=COUNTY_METRIC_SOURCES,
    join_keys=counties.join_keys,
    panel=counties.panel,
    classify_years=counties.classify_years,
    changes=counties.changes,
    classify_changes=counties.classify_changes,
    with_boundaries=counties.with_boundaries,
)
GRAINS = (STATES, COUNTIES)


@dataclass(frozen=True)
class LayerFamily:
    """The annual or year-over-year layers of a grain. They share a schema and are stored in one table."""

    grain: Grain
    shows_change: bool

    @property
    def name(self) -> str:
        """The name of the family's table, such as ``county_change_layers``."""
        return f"{self.grain.name}_{'change' if self.shows_change else 'annual'}_layers"

    @property
    def year_column(self) -> str:
        """The year column that determines which layer a row belongs to."""
        return "year_to" if self.shows_change else "year"

    def years(self, study: Study) -> range:
        """Return the values of `year_column` that have a layer."""
        return study.change_years if self.shows_change else study.years

    def layer_names(self, study: Study) -> list[str]:
        """Return a layer name for each year in `years`, such as ``state_suicide_unemployment_diff_geo_07_08``."""
        prefix = f"{self.grain.name}_{study.cause_slug}_unemployment"
        if self.shows_change:
            return [
                f"{prefix}_diff_geo_{year_suffix(year - 1)}_{year_suffix(year)}"
                for year in self.years(study)
            ]
        return [f"{prefix}_geo_{year_suffix(year)}" for year in self.years(study)]

    def classes(self, panel_df: DataFrame) -> DataFrame:
        """Compute the family's annual or change classes from its grain's panel."""
        grain = self.grain
        return (
            grain.classify_changes(grain.changes(panel_df))
            if self.shows_change
            else grain.classify_years(panel_df)
        )

    def layer(self, study: Study) -> Column:
        """Return a column expression that maps each row's year to its layer name."""
        names = F.lit(self.layer_names(study)).cast("array<string>")
        return F.get(names, F.col(self.year_column) - self.years(study).start)

    def features(
        self, classes_df: DataFrame, sources: Sources, study: Study
    ) -> DataFrame:
        """Join the classified rows to their boundaries and add the ``layer`` column."""
        features_df = self.grain.with_boundaries(
            classes_df, sources[self.grain.boundary_source]
        )
        return features_df.withColumn("layer", self.layer(study))

    def table(self, store: Store) -> Table:
        """Return the family's output table, partitioned by ``layer``."""
        return store.table(self.name, "layer")

    def write(self, store: Store, features_df: DataFrame, study: Study) -> DataFrame:
        """Overwrite the family's table with one partition per layer, and read it back."""
        return self.table(store).write(
            features_df, [(name,) for name in self.layer_names(study)]
        )


STATE_ANNUAL = LayerFamily(STATES, shows_change=False)
STATE_CHANGE = LayerFamily(STATES, shows_change=True)
COUNTY_ANNUAL = LayerFamily(COUNTIES, shows_change=False)
COUNTY_CHANGE = LayerFamily(COUNTIES, shows_change=True)
FAMILIES = (STATE_ANNUAL, STATE_CHANGE, COUNTY_ANNUAL, COUNTY_CHANGE)


def for_each_family(
    spark: SparkSession,
    sources: Sources,
    study: Study,
    action: Callable[[LayerFamily, DataFrame], R],
    families: Sequence[LayerFamily] = FAMILIES,
) -> list[R]:
    """Run ``action(family, panel_df)`` concurrently for each family, computing each grain's panel only once."""

    def process_grain(grain: Grain) -> list[R]:
        panel_df = checkpoint_with_skew_check(
            grain.panel(sources, study), grain.area_key
        )
        grain_families = [family for family in families if family.grain is grain]
        return map_concurrently(
            spark, lambda family: action(family, panel_df), grain_families
        )

    grains = dict.fromkeys(family.grain for family in families)
    precheck_hot_keys(
        {
            source_df: keys_df
            for grain in grains
            for source_df, keys_df in grain.join_keys(sources).items()
        }
    )
    return [
        result
        for results in map_concurrently(spark, process_grain, grains)
        for result in results
    ]


def union_boundaries(sources: Sources) -> DataFrame:
    """Union the state and county boundaries as ``grain, ogc_fid, geom``."""
    boundary_dfs = {grain.name: sources[grain.boundary_source] for grain in GRAINS}
    return union_by_name(
        [
            df.select(F.lit(grain).alias("grain"), "ogc_fid", "geom")
            for grain, df in boundary_dfs.items()
        ]
    )


def get_catalog_table(store: Store) -> Table:
    """Return the catalog table, partitioned by ``origin``: ``source`` for inherited entries, else the family name."""
    return store.table("layer_catalog", "origin")


def build_catalog_entries(
    spark: SparkSession, family: LayerFamily, study: Study
) -> DataFrame:
    """Build one catalog row per layer in the family, declaring its geometry as 2D WKB MultiPolygons."""
    names_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(family.layer_names(study))).alias("name")
    )
    return names_df.selectExpr(
        f"'{family.grain.name}' AS grain",
        "string(name) AS f_table_name",
        "'GEOMETRY' AS f_geometry_column",
        "6 AS geometry_type",
        "2 AS coord_dimension",
        "int(NULL) AS srid",
        "'WKB' AS geometry_format",
        f"'{family.name}' AS origin",
    )


def write_catalog(
    store: Store, source_catalog_df: DataFrame, study: Study
) -> DataFrame:
    """Overwrite the catalog with the source entries (excluding the boundary tables) and an entry for every layer."""
    is_boundary_entry = F.struct("grain", "f_table_name").isin(
        [F.struct(F.lit(grain.name), F.lit(grain.boundary_source)) for grain in GRAINS]
    )
    inherited_df = source_catalog_df.filter(~is_boundary_entry).select(
        *LAYOUTS[CATALOG].columns, F.lit("source").alias("origin")
    )
    entry_dfs = [
        build_catalog_entries(store.spark, family, study) for family in FAMILIES
    ]
    return (
        get_catalog_table(store)
        .write(union_by_name([inherited_df, *entry_dfs]))
        .drop("origin")
    )


def _build_family(
    spark: SparkSession,
    data_dir: str,
    family: LayerFamily,
    study: Study,
    output: str | None,
) -> DataFrame:
    grain, store = family.grain, Store(spark, output)
    sources = read_sources(
        spark, data_dir, *grain.figure_sources, grain.boundary_source
    )
    [classes_df] = for_each_family(spark, sources, study, LayerFamily.classes, [family])
    layers_df = family.write(store, family.features(classes_df, sources, study), study)
    get_catalog_table(store).replace_partitions(
        build_catalog_entries(spark, family, study), [(family.name,)]
    )
    return layers_df.drop("layer")


@job
def state_annual_layers(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write and register one state layer per year, joining boundaries on state name."""
    return _build_family(spark, data_dir, STATE_ANNUAL, study, output)


@job
def state_change_layers(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write and register one state layer per pair of consecutive years, joining boundaries on state name."""
    return _build_family(spark, data_dir, STATE_CHANGE, study, output)


@job
def county_annual_layers(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write and register one county layer per year, joining boundaries and census attributes on county code."""
    return _build_family(spark, data_dir, COUNTY_ANNUAL, study, output)


@job
def county_change_layers(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write and register one county layer per pair of consecutive years, joining on the earlier year's county code."""
    return _build_family(spark, data_dir, COUNTY_CHANGE, study, output)


@job
def layer_catalog(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Write the catalog that GIS tools use to look up layers and their geometry columns."""
    return write_catalog(
        Store(spark, output), read_source(spark, data_dir, CATALOG), study
    )
