"""Helpers to run Arrow UDFs over size-bounded text batches and add result columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SLICE_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at the slice size, unless the session already configures a limit.

    Several copies of each batch are held off-heap, and by default a batch can reach 64 MB per task.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _SLICE_BYTES)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of up to 2 MB plus at most one extra text. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def map_text_batches(
    batch_func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_func`` to batches of `sanitized_text` as an Arrow UDF. It must return one value per text."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            batch_func(texts[text_slice])
            for texts in batches
            for text_slice in iter_text_slices(texts)
        )
        # Python workers are reused across tasks and would otherwise hold their peak memory through all later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return process_batches(sanitized_text())


def map_texts(func: Callable[[str], Any], result_type: str) -> Column:
    """Row-at-a-time variant of `map_text_batches`, for functions that do not benefit from vectorization."""
    arrow_type = ddl_to_arrow_type(result_type)
    return map_text_batches(
        lambda texts: pa.array([func(text) for text in texts.to_pylist()], arrow_type),
        result_type,
    )


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_scratch"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``withColumn`` for an expensive expression, which Spark would otherwise inline into every later filter on it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate an expensive struct once and expand its fields into columns, replacing any with the same name."""
    temp_col = temp_column_name(df)
    struct_df = with_column_evaluated_once(df, temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
