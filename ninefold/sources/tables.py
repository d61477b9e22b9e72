"""Read the input tables and validate their columns before processing starts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ninefold.runtime import map_concurrently
from ninefold.sources.layouts import LAYOUTS
from ninefold.study import Study

Sources = Mapping[str, DataFrame]


class MissingColumnError(ValueError):
    """A source table is missing a column that the job requires."""


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sources(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several source tables into a dict keyed by name, listing their files concurrently."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_source(spark, data_dir, name), names
            ),
        )
    )


def require_columns(sources: Sources, study: Study) -> None:
    """Raise `MissingColumnError` listing any columns required by the study that are missing from the sources."""
    missing = [
        f"{name}.{column}"
        for name, df in sources.items()
        for column in LAYOUTS[name].needed_columns(study)
        if column not in df.columns
    ]
    if missing:
        raise MissingColumnError(f"the sources lack {', '.join(missing)}")
