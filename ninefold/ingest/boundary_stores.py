"""Audit, load and diff boundary layers delivered as SQLite files.

A delivery is a table of ``file_path, content`` with paths under ``state/`` or ``county/``. Each file's catalog
is validated against its tables within a single row, so file contents are never shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from ninefold.functions.cells import whole_number
from ninefold.jobs import job
from ninefold.operators.panel import union_by_name
from ninefold.runtime import map_concurrently, register_pickle_by_value
from ninefold.sources import sqlite_contents, sqlite_slices
from ninefold.sources.layouts import LAYOUTS
from ninefold.sources.store import Store
from ninefold.sources.tables import read_source

register_pickle_by_value(sqlite_contents)
register_pickle_by_value(sqlite_slices)

_GRAINS = ("state", "county")

# Catalog geometry type codes for Polygon and MultiPolygon.
_POLYGON_TYPES = (3, 6)


def audit_stores(files: DataFrame) -> DataFrame:
    """Return ``file_path, layer, status, geometry_column, srid, features`` for each table in a file or its catalog.

    Names match case-insensitively, and a table's most usable catalog entry is chosen. The status is ``ok``,
    ``no_catalog``, ``unlisted``, ``absent_table``, ``absent_column`` or ``not_wkb_polygons``. A corrupt or
    empty file produces one row with a null layer and status ``unreadable_file`` or ``no_layers``.
    """
    layers = _with_store_metadata(files).select(
        "file_path", "contents", F.inline_outer(_layers(F.col("contents")))
    )
    file_status = F.when(F.isnull("contents"), "unreadable_file").otherwise("no_layers")
    return layers.withColumn("status", F.coalesce("status", file_status)).drop(
        "contents"
    )


def read_boundary_stores(files: DataFrame, grain: str) -> DataFrame:
    """Read the features of a grain's ``ok`` layers into its boundary schema, plus ``file_path, layer, srid``.

    Missing columns, non-integer ids or areas, and text or empty geometries become null. Codes stored as
    numbers have lost their leading zeros, which joins ignore.
    """
    layout = LAYOUTS[f"{grain}_boundaries"]
    attributes_ddl = ", ".join(
        f"{column} string" for column in layout.columns if column != "geom"
    )
    schema = StructType.fromDDL(
        f"file_path string, layer string, srid int, geom binary, {attributes_ddl}"
    )
    valid_layers = F.filter(
        _layers(F.col("contents")), lambda layer: layer.status == "ok"
    )
    features = (
        _with_store_metadata(files.where(F.col("file_path").startswith(f"{grain}/")))
        .select("file_path", "content", valid_layers.alias("layers"))
        .mapInArrow(
            partial(sqlite_contents.read_layers, schema=to_arrow_schema(schema)), schema
        )
    )
    integer_columns = {
        column: whole_number(column)
        for column in layout.columns
        if layout.data_type(column) == "bigint"
    }
    return features.withColumns(integer_columns).select(
        "file_path", "layer", "srid", *layout.columns
    )


def compare_boundaries(
    current: DataFrame, delivered: DataFrame, area_key: Column
) -> DataFrame:
    """Diff two boundary tables into ``area, change, current_features, delivered_features`` per non-null ``area_key``.

    An area is ``added``, ``removed``, ``reshaped`` (its geometry sets are not byte-identical) or ``unchanged``.
    Only geometry hashes are shuffled, and they are aggregated rather than joined, so duplicate keys cannot fan out.
    """
    hashed_tables = [
        table.select(
            area_key.alias("area"),
            F.sha2("geom", 256).alias("shape"),
            F.lit(is_new).alias("is_new"),
        )
        for table, is_new in ((current, False), (delivered, True))
    ]
    shape_counts = (
        union_by_name(hashed_tables)
        .where("area IS NOT NULL")
        .groupBy("area", "shape")
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
    )
    change_type = (
        F.when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(F.min(F.least("old", "new")) == 0, "reshaped")
        .otherwise("unchanged")
    )
    return shape_counts.groupBy("area").agg(
        change_type.alias("change"),
        F.sum("old").alias("current_features"),
        F.sum("new").alias("delivered_features"),
    )


def _with_store_metadata(files: DataFrame) -> DataFrame:
    describe_udf = F.arrow_udf(
        sqlite_contents.describe, from_arrow_type(sqlite_contents.CONTENTS_TYPE)
    )
    return files.select(
        "file_path", "content", describe_udf("content").alias("contents")
    )


def _layers(contents: Column) -> Column:
    """Return a status struct for each table in a file and for each catalog name with no matching table."""
    entries = F.coalesce(contents.entries, F.array())

    def validate_table(table: Column) -> Column:
        matching_entries = F.filter(
            entries, lambda entry: F.lower(entry.f_table_name) == F.lower(table["name"])
        )
        best_entry = F.array_max(
            F.transform(
                matching_entries,
                lambda entry: _validate_catalog_entry(entry, table["columns"]),
            )
        )
        status = (
            F.when(contents.entries.isNull(), "no_catalog")
            .when(best_entry.isNull(), "unlisted")
            .when(~best_entry.has_column, "absent_column")
            .when(~best_entry.has_polygons, "not_wkb_polygons")
            .otherwise("ok")
        )
        return _status_struct(
            table["name"],
            status,
            best_entry.geometry_column,
            best_entry.srid,
            table["rows"],
        )

    missing_tables = F.array_except(
        _lowercase_names(entries.f_table_name),
        _lowercase_names(contents.tables["name"]),
    )
    missing_statuses = F.transform(
        missing_tables,
        lambda name: _status_struct(name, "absent_table", None, None, None),
    )
    return F.concat(F.transform(contents.tables, validate_table), missing_statuses)


def _validate_catalog_entry(entry: Column, columns: Column) -> Column:
    """Validate a catalog entry against a table's columns. Struct fields are ordered so more usable entries sort higher."""
    geometry_column = F.get(
        F.filter(
            columns, lambda name: F.lower(name) == F.lower(entry.f_geometry_column)
        ),
        0,
    )
    has_polygons = (
        whole_number(entry.geometry_type).isin(*_POLYGON_TYPES)
        & (whole_number(entry.coord_dimension) == 2)
        & (F.upper(entry.geometry_format) == "WKB")
    )
    return F.struct(
        geometry_column.isNotNull().alias("has_column"),
        has_polygons.eqNullSafe(True).alias("has_polygons"),
        whole_number(entry.srid).try_cast("int").alias("srid"),
        geometry_column.alias("geometry_column"),
    )


def _status_struct(*values: Column | str | None) -> Column:
    field_names = ("layer", "status", "geometry_column", "srid", "features")
    return F.struct(
        *(
            F.lit(value).alias(name)
            for name, value in zip(field_names, values, strict=True)
        )
    )


def _lowercase_names(names: Column) -> Column:
    return F.transform(names, lambda name: F.lower(name))


@job
def audit_boundary_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each layer in the delivered SQLite files can be loaded and, if not, why."""
    return audit_stores(read_source(spark, data_dir, "boundary_stores"))


@job
def load_boundary_stores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid layers of the delivered SQLite files into the atlas's state and county boundary tables."""
    files = read_source(spark, data_dir, "boundary_stores")
    store = Store(spark, output)

    def load_grain(grain: str) -> DataFrame:
        boundaries = store.table(f"{grain}_boundaries.parquet").write(
            read_boundary_stores(files, grain)
        )
        return boundaries.select(F.lit(grain).alias("grain"), "*")

    return union_by_name(map_concurrently(spark, load_grain, _GRAINS))


@job
def boundary_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the delivered boundaries against the current ones, matching states by name and counties by code."""
    files = read_source(spark, data_dir, "boundary_stores")

    def diff_grain(grain: str, area_key: Column) -> DataFrame:
        current = read_source(spark, data_dir, f"{grain}_boundaries")
        return compare_boundaries(
            current, read_boundary_stores(files, grain), area_key
        ).select(F.lit(grain).alias("grain"), "*")

    return union_by_name(
        [
            diff_grain("state", F.col("state_name")),
            diff_grain("county", whole_number("geoid20").cast("string")),
        ]
    )
