"""Write map layers as Shapefiles for desktop GIS tools.

A Shapefile is limited to 2 GB, so each layer is a folder of part files that tasks write in parallel
without a shuffle. Spark computes the field widths, orients the rings and encodes the attribute records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from ninefold.functions.geometry import wound_rings
from ninefold.operators.panel import union_by_name
from ninefold.runtime import register_pickle_by_value, create_small_df
from ninefold.sources import files, shapefile_parts
from ninefold.sources.shapefile_parts import DbfField

register_pickle_by_value(shapefile_parts)

# DBF attribute table limits, in bytes.
MAX_NAME_LENGTH = 10
MAX_TEXT_WIDTH = 254

LONG_VALUES = "long_values"

_PART_BYTES = 128 << 20
_RECORD_SCHEMA = "layer string, attributes binary, shape binary"


def encode_shape_record(shape_col: str) -> Column:
    """Encode a decoded shape as the binary record that `write_shapefiles` expects in ``geometry``."""
    return F.arrow_udf(shapefile_parts.pack_polygons, "binary")(wound_rings(shape_col))


def write_shapefiles(
    features_df: DataFrame,
    output_dir: str,
    layers: Sequence[str],
    value_sources: Sequence[DataFrame] = (),
    part_bytes: int = _PART_BYTES,
) -> None:
    """Write each layer, even if empty, to the new folder ``<output_dir>/<layer>``, in UTF-8 and EPSG:4326.

    ``geometry`` must be the output of `encode_shape_record` or null. All other columns except ``layer`` become
    attributes. Field widths are computed from ``value_sources`` (e.g. the inputs of a join) if given, and
    otherwise from ``features_df``.

    Nothing is truncated. A column name that is too long raises ValueError. A string that is too long is left
    blank and stored in full as Parquet under ``<output_dir>/long_values``, keyed by ``layer``, ``ogc_fid`` and
    column name. The format does not distinguish empty strings from null or preserve trailing spaces.
    """
    schema = features_df.drop("layer", "geometry").schema
    if long_names := [
        name for name in schema.names if len(name.encode()) > MAX_NAME_LENGTH
    ]:
        raise ValueError(
            f"{long_names[0]!r} is too long for a Shapefile, whose names have {MAX_NAME_LENGTH} bytes"
        )
    if not layers:
        return
    widths = _compute_field_widths(value_sources or [features_df], schema.names)
    fields = [
        _to_dbf_field(column, min(widths[column.name], MAX_TEXT_WIDTH))
        for column in schema
    ]
    make_files = partial(
        shapefile_parts.part_files, fields=fields, part_bytes=part_bytes
    )

    attributes = F.concat(*map(_pad_field, fields)).alias("attributes")
    records_df = features_df.select(
        "layer", attributes, F.col("geometry").alias("shape")
    )
    files.write_from_tasks(
        records_df.sortWithinPartitions(*records_df.columns), output_dir, make_files
    )
    written_layers = files.list_names(features_df.sparkSession, output_dir)
    if placeholder_rows := [
        (layer, None, None) for layer in layers if layer not in written_layers
    ]:
        files.write_from_tasks(
            create_small_df(features_df.sparkSession, placeholder_rows, _RECORD_SCHEMA),
            output_dir,
            make_files,
        )

    if oversized_cols := [
        name for name, width in widths.items() if width > MAX_TEXT_WIDTH
    ]:
        unpivoted_df = features_df.unpivot(
            ["layer", "ogc_fid"], oversized_cols, "column_name", "value"
        )
        unpivoted_df.filter(F.octet_length("value") > MAX_TEXT_WIDTH).write.parquet(
            f"{output_dir}/{LONG_VALUES}/{layers[0]}"
        )


def _compute_field_widths(
    dfs: Sequence[DataFrame], columns: Sequence[str]
) -> dict[str, int]:
    """Return each column's maximum byte length across ``dfs``, so that all parts share one record layout."""
    length_dfs = [
        df.selectExpr(
            *(
                f"octet_length(string(`{name}`)) AS `{name}`"
                for name in columns
                if name in df.columns
            )
        )
        for df in dfs
    ]
    return (
        union_by_name(length_dfs)
        .selectExpr(*(f"greatest(max(`{name}`), 1) AS `{name}`" for name in columns))
        .first()
        .asDict()
    )


def _to_dbf_field(column: StructField, width: int) -> DbfField:
    if isinstance(column.dataType, FractionalType):
        return DbfField(column.name, "N", max(width, 24), decimals=15)
    return DbfField(
        column.name,
        "N" if isinstance(column.dataType, IntegralType) else "C",
        width,
        decimals=0,
    )


def _pad_field(field: DbfField) -> Column:
    pad_fn = "rpad" if field.kind == "C" else "lpad"
    text_expr = f"string(`{field.name}`)"
    return F.expr(
        f"{pad_fn}(binary(if(octet_length({text_expr}) <= {field.width}, {text_expr}, '')), {field.width}, binary(' '))"
    )
