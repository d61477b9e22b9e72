"""Incrementally update the yearly county choropleth layers from a stream of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ninefold.functions.cells import whole_number
from ninefold.functions.classes import fill_color
from ninefold.operators.skew import MAX_BROADCAST_ROWS
from ninefold.plans import counties
from ninefold.plans.revisions import (
    CLASS_GROUP_KEY,
    RevisedDeaths,
    find_affected_groups,
    apply_revisions,
    get_active_records,
)
from ninefold.runtime import checkpoint, row_count
from ninefold.sources.keyed import KeyedTable, cluster_by_range, filter_by_keys
from ninefold.sources.store import Store
from ninefold.sources.tables import Sources
from ninefold.streaming.feeds import create_checkpointed_writer
from ninefold.study import DEFAULT_STUDY, Study

_STREAM_NAME = "live_county_layers"


class LiveCountyLayers:
    """County layers maintained incrementally from a stream of revisions.

    Only the states and years affected by a batch are reclassified and rewritten. The first run stores
    its inputs clustered by county code or state, so that small batches benefit from file skipping.
    The death records are updated last, so interrupted, replayed or out-of-order batches yield the same layers.
    """

    def __init__(
        self,
        feed: DataFrame,
        sources: Sources,
        store: Store,
        study: Study = DEFAULT_STUDY,
    ) -> None:
        self._feed = feed
        self._sources = sources
        self._store = store
        self._study = study
        input_store = Store(store.spark, f"{store.root}/live_county_inputs")
        self._deaths = RevisedDeaths(input_store)
        self._unemployment = input_store.table("county_unemployment")
        self._boundaries = input_store.table("county_boundaries")
        self._layers = KeyedTable(store, _STREAM_NAME, CLASS_GROUP_KEY)

    def writer(self) -> DataStreamWriter:
        """Return the stream writer, initialising the input tables and layers on the first run."""
        if not self._layers.exists():
            self._start()
        return create_checkpointed_writer(
            self._feed, self._store, _STREAM_NAME
        ).foreachBatch(lambda batch, _: self.apply(batch))

    def read(self) -> DataFrame:
        """Read the layer features for all years."""
        return self._layers.read()

    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch of revisions to the layers."""
        superseded, updates = self._deaths.resolve(
            self._deaths.screen(batch).filter(counties.is_in_study(self._study))
        )
        affected_groups = checkpoint(find_affected_groups(superseded, updates))
        if row_count(affected_groups):
            records = checkpoint(
                apply_revisions(
                    filter_by_keys(self._deaths.figures.read(), affected_groups),
                    updates,
                )
            )
            states, codes = (
                checkpoint(records.selectExpr(key).distinct())
                for key in ("state", "geoid20 AS code")
            )
            lookups = _prefilter_by_keys(
                self._unemployment.read(), states
            ), _prefilter_by_keys(self._boundaries.read(), codes)
            self._layers.replace(affected_groups, self._draw(records, *lookups))
        self._deaths.figures.replace(updates, updates)

    def _start(self) -> None:
        self._deaths.load(
            counties.stage_study_deaths(self._sources["county_deaths"], self._study)
        )
        unemployment = self._unemployment.write(
            cluster_by_range(self._sources["county_unemployment"], "state")
        )
        boundaries_with_code = self._sources["county_boundaries"].withColumn(
            "code", whole_number("geoid20")
        )
        boundaries = self._boundaries.write(
            cluster_by_range(boundaries_with_code, "code")
        )
        self._layers.rebuild(
            self._draw(
                get_active_records(self._deaths.figures.read()),
                unemployment,
                boundaries,
            )
        )

    def _draw(
        self, staged_deaths: DataFrame, unemployment: DataFrame, boundaries: DataFrame
    ) -> DataFrame:
        rates = counties.compute_death_rates(staged_deaths, unemployment, self._study)
        features = counties.with_boundaries(counties.classify_years(rates), boundaries)
        return features.select(
            *counties.COUNTY_KEY,
            "year",
            "ogc_fid",
            "geometry",
            "suicides",
            "population",
            *counties.MEASURES,
            "bimode",
            fill_color("bimode").alias("fill_color"),
        )


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to ``keys`` before an inner join, unless the keys are too many to broadcast and need a shuffle."""
    return filter_by_keys(df, keys) if row_count(keys) <= MAX_BROADCAST_ROWS else df
