"""Export the styled layers as Shapefiles with a style sheet, for use in desktop GIS tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.maps.shapes import with_derived_geometry
from ninefold.plans.layers import LayerFamily, for_each_family
from ninefold.plans.styling import styled, write_style_sheet
from ninefold.runtime import checkpoint
from ninefold.sources.layouts import LAYER_SOURCES
from ninefold.sources.shapefile import encode_shape_record, write_shapefiles
from ninefold.sources.shapefile_parts import HEADER_BYTES, INDEX_ENTRY_BYTES
from ninefold.sources.store import Store
from ninefold.sources.tables import Sources, read_sources
from ninefold.study import DEFAULT_STUDY, Study

# Aliases for columns that exceed the Shapefile limit of ten characters per field name.
SHORT_FIELD_NAMES = {
    "suicide_percent": "suic_pct",
    "suicide_percent_diff": "suic_diff",
    "suicides_from": "suic_from",
    "suicides_to": "suic_to",
    "unemployment_percent": "unemp_pct",
    "unemployment_percent_diff": "unemp_diff",
    "suicide_unemployment_ratio_percent": "ratio_pct",
    "population_from": "pop_from",
    "population_to": "pop_to",
}


def export_shapefiles(
    sources: Sources, store: Store, study: Study = DEFAULT_STUDY
) -> str:
    """Write all layers to the next numbered folder under ``shapefiles``, and return that folder."""
    encoded_sources = with_derived_geometry(
        store.spark, sources, encode_shape_record("shape")
    )

    def export_family(folder: str, family: LayerFamily, panel: DataFrame) -> None:
        # Checkpoint because the classes are read twice: to size the fields and to write them.
        classes = checkpoint(family.classes(panel))
        features = styled(
            family.features(classes, encoded_sources, study)
        ).withColumnsRenamed(SHORT_FIELD_NAMES)
        inputs = [
            styled(classes).withColumnsRenamed(SHORT_FIELD_NAMES),
            encoded_sources[family.grain.boundary_source],
        ]
        write_shapefiles(
            features, folder, family.layer_names(study), value_sources=inputs
        )

    with store.new_export("shapefiles") as folder:
        for_each_family(
            store.spark, encoded_sources, study, partial(export_family, folder)
        )
        write_style_sheet(Store(store.spark, folder))
    return folder


@job
def shapefile_export(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Export all layers as Shapefiles, and count each layer's features from the index files that were written."""
    folder = export_shapefiles(
        read_sources(spark, data_dir, *LAYER_SOURCES), Store(spark, output), study
    )
    index_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.shx", recursiveFileLookup=True
    )
    entry_count = F.expr(f"(length - {HEADER_BYTES}) div {INDEX_ENTRY_BYTES}")
    layer = F.element_at(F.split("path", "/"), -2).alias("layer")
    return index_files.groupBy(layer).agg(F.sum(entry_count).alias("feature_count"))
