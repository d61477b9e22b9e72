"""Layers with year-suffixed column names, as expected by map projects that use one table per year."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ninefold.operators.panel import union_by_name
from ninefold.runtime import create_small_df

_YEARLY_COUNTY_METRICS = (
    "suicides",
    "population",
    "unemployment_percent",
    "suicide_percent",
)


def with_year_column_names(features_df: DataFrame, layer_name: str) -> DataFrame:
    """Rename a layer's columns using the two-digit years at the end of ``layer_name``.

    In change layers, the years replace the ``_from`` and ``_to`` suffixes. In annual county layers, the year is
    appended to each metric; only these layers keep a year column. ``geometry`` becomes ``GEOMETRY`` to match the catalog.
    """
    *_, from_year, to_year = layer_name.split("_")
    if "year_to" in features_df.columns:
        features_df = features_df.drop("year_from", "year_to")
        renames = {
            name: re.sub("_to$", f"_{to_year}", re.sub("_from$", f"_{from_year}", name))
            for name in features_df.columns
        }
    elif "county" in features_df.columns:
        renames = {name: f"{name}_{to_year}" for name in _YEARLY_COUNTY_METRICS}
    else:
        features_df, renames = features_df.drop("year"), {}
    return features_df.withColumnsRenamed({**renames, "geometry": "GEOMETRY"})


def describe_columns(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count, min and max of each column, for layers whose schemas differ only in column names.

    Min and max are null for non-numeric columns. Empty layers are included.
    """
    reference_df = next(iter(layers.values()))
    positional_cols = [f"_{position}" for position in range(len(reference_df.columns))]
    stats_sql = ", ".join(
        f"struct(count({name}) AS n, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value)"
        for name, field in zip(positional_cols, reference_df.schema)
        for numeric_expr in [
            f"double({name if isinstance(field.dataType, NumericType) else 'NULL'})"
        ]
    )
    stats_df = (
        union_by_name(
            [
                df.toDF(*positional_cols).withColumn("layer", F.lit(layer))
                for layer, df in layers.items()
            ]
        )
        .groupBy("layer")
        .agg(F.expr(f"array({stats_sql}) AS summaries"))
    )
    column_rows = [
        (layer, name, position)
        for layer, df in layers.items()
        for position, name in enumerate(df.columns, start=1)
    ]
    columns_df = create_small_df(
        reference_df.sparkSession,
        column_rows,
        "layer string, column_name string, column_position int",
    )
    return (
        columns_df.join(F.broadcast(stats_df), "layer", "left")
        .withColumn("own", F.try_element_at("summaries", "column_position"))
        .selectExpr(
            *columns_df.columns,
            "zeroifnull(own.n) AS value_count",
            "own.min_value",
            "own.max_value",
        )
    )
