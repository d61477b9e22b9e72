"""Helpers for the shared working directory, reliable checkpoints, concurrent jobs and shipping code to executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

_folder_lock = threading.Lock()
_checkpoint_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="ninefold-")
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/ninefold-{uuid.uuid4().hex}"


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory so that it survives executor loss.

    The row count is recorded in the same pass (see `row_count`). An existing checkpoint is returned unchanged.
    """
    return (
        df
        if df in _checkpoint_row_counts
        else checkpoint_with_metric(df, F.expr("count(*)"))[0]
    )


def checkpoint_with_metric(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Return a checkpoint of ``df`` and the value of ``agg_expr`` over it, computed in a single Spark job."""
    get_shared_dir(df.sparkSession)
    observation = Observation()
    checkpointed_df = df.observe(
        observation, F.expr("count(*) AS rows"), agg_expr.alias("value")
    ).checkpoint()
    metrics = observation.get
    _checkpoint_row_counts[checkpointed_df] = metrics["rows"]
    return checkpointed_df, metrics["value"]


def row_count(df: DataFrame) -> int:
    """Return the row count, for choosing between plans. Results of `checkpoint` use their cached count."""
    cached_count = _checkpoint_row_counts.get(df)
    return df.count() if cached_count is None else cached_count


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to a few independent items, one thread each, so their Spark jobs can use idle cores.

    Results preserve the order of ``items``. All calls finish before the first error is raised.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], R]) -> list[R]:
    """Run zero-argument callables concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)


def register_pickle_by_value(module: ModuleType) -> None:
    """Pickle a self-contained module's functions by value, so executors do not need this library installed."""
    cloudpickle.register_pickle_by_value(module)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
