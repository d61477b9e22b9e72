"""Handle data skew by using a separate query plan for groups that are too large for one task.

A window, or a join on the group key, shuffles a whole group into one task. That works for the counties
of a typical state, but not for a whole year or for a state with a third of all rows. Groups are therefore
counted first. The rows of an oversized group stay distributed across the cluster, and the group-level
values they need are broadcast to them.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from ninefold.runtime import checkpoint, checkpoint_with_metric, row_count

MAX_GROUP_ROWS_SETTING = "spark.ninefold.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 250_000

TASK_BYTES_SETTING = "spark.ninefold.taskBytes"
_DEFAULT_TASK_BYTES = 128 << 20

# Caps the number of oversized groups, which bounds every broadcast of one row per oversized group.
_MAX_OVERSIZED_GROUPS = 100_000

MAX_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_BYTES = 64 << 20

# The sample fraction and minimum sample count together detect nearly every key with _HOT_KEY_ROWS rows.
_HOT_KEY_ROWS = 500
_SAMPLE_FRACTION = 0.02
_HOT_KEY_MIN_SAMPLE_COUNT = 5

_SKETCH_COUNTERS = 2048

DataFrameTransform = Callable[[DataFrame], DataFrame]

# For each source table in use, a lock and the cached hot keys for each set of join columns.
_hot_keys_by_source: WeakKeyDictionary[DataFrame, tuple[threading.Lock, dict]] = (
    WeakKeyDictionary()
)

# For each source table in use, the key columns known to have no hot keys.
_skew_free_key_columns: WeakKeyDictionary[DataFrame, set[str]] = WeakKeyDictionary()


class SizedGroups:
    """A checkpointed DataFrame with precomputed group sizes. Nulls in ``by`` are grouped like any other value.

    ``row_id`` is the name of an added unique id column that distinguishes duplicate rows.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str]) -> None:
        self._by = list(by)
        # Instances can be nested with different keys, so each nesting level gets its own id column.
        self.row_id = (
            f"_row_id_{sum(column.startswith('_row_id_') for column in rows.columns)}"
        )
        checkpointed = checkpoint(rows)
        self._total = row_count(checkpointed)

        configured_limit = int(
            rows.sparkSession.conf.get(
                MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)
            )
        )
        max_group_rows = max(configured_limit, self._total // _MAX_OVERSIZED_GROUPS)
        self._oversized_keys = None
        self.oversized_count = 0
        self._oversized_total = 0
        if self._total > max_group_rows:
            oversized_groups = _compute_group_sizes(checkpointed, by).filter(
                F.col("_rows") > max_group_rows
            )
            metrics_expr = F.expr(
                "array(count(*), zeroifnull(sum(_rows)), zeroifnull(max(_depth)))"
            )
            self._oversized_keys, metrics = checkpoint_with_metric(
                oversized_groups, metrics_expr
            )
            self.oversized_count, self._oversized_total, max_row_offset = metrics
            # Oversized groups are processed in their current partitions, so repartition first if those are skewed.
            num_partitions = rows.sparkSession.sparkContext.defaultParallelism
            if max_row_offset > 2 * max(max_group_rows, self._total // num_partitions):
                checkpointed = checkpoint(checkpointed.repartition(num_partitions))
        # A checkpoint fixes the partitioning and row order, so row ids are stable across scans.
        self._rows = checkpointed.withColumn(
            self.row_id, F.monotonically_increasing_id()
        )

    def apply(
        self, ordinary: DataFrameTransform, oversized: DataFrameTransform
    ) -> DataFrame:
        """Apply ``ordinary`` or ``oversized`` to each group based on its size. Both must return the same columns."""
        if not self._oversized_total:
            results = [ordinary(self._rows)]
        elif self._oversized_total == self._total:
            results = [oversized(self._rows)]
        else:
            ordinary_rows = join_broadcast(
                self._rows, self._oversized_keys, self._by, "left_anti"
            )
            results = [
                ordinary(ordinary_rows),
                oversized(self.only_oversized(self._rows)),
            ]
        return reduce(DataFrame.unionByName, results).drop(self.row_id)

    def only_oversized(self, rows: DataFrame) -> DataFrame:
        """Filter a DataFrame with the same key columns to the rows of the oversized groups."""
        return join_broadcast(rows, self._oversized_keys, self._by, "left_semi")


def _compute_group_sizes(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's row count as ``_rows`` and its largest row offset within a partition as ``_depth``."""
    # The low 33 bits of monotonically_increasing_id are the row's offset within its partition.
    with_offsets = rows.withColumn("_depth", F.monotonically_increasing_id() % 2**33)
    return with_offsets.groupBy(*by).agg(
        F.count("*").alias("_rows"), F.max("_depth").alias("_depth")
    )


def join_broadcast(
    rows: DataFrame, small_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a table of bounded size to avoid shuffling ``rows``. Key comparison is null-safe."""
    join_key = F.struct(*on)
    keyed_df = small_df.select(
        join_key.alias("_key"),
        *(column for column in small_df.columns if column not in on),
    )
    return rows.join(F.broadcast(keyed_df), join_key == F.col("_key"), how).drop("_key")


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Hint a broadcast join if ``rows`` is within the row and byte limits, or a sort-merge join otherwise.

    ``count`` is an optional upper bound on the row count. Fixed-width rows are only counted; rows with
    strings, binary data or arrays also have their size in bytes measured.
    """
    size_bytes = 0
    if not _has_fixed_width(rows.schema) and (count or 0) <= MAX_BROADCAST_ROWS:
        count, size_bytes = rows.selectExpr(
            "count(*)", "zeroifnull(sum(octet_length(string(struct(*)))))"
        ).first()
    elif count is None:
        count = row_count(rows)
    return (
        F.broadcast(rows)
        if count <= MAX_BROADCAST_ROWS and size_bytes <= _MAX_BROADCAST_BYTES
        else rows.hint("merge")
    )


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, NumericType | BooleanType)


def estimate_num_partitions(spark: SparkSession, size_bytes: float) -> int:
    """Estimate the number of partitions for data that will use about ``size_bytes`` of memory.

    Adaptive query execution (AQE) sees only the compressed shuffle size, not how much the data expands afterwards.
    """
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / bytes_per_task)
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key, where the other side may have a hot key.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffle.
    An aggregate is already partitioned by its key and would skip that shuffle.
    """
    return aggregated_df.hint("rebalance")


def join_with_salting(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Inner join that salts keys that are hot on both sides, spreading their many-to-many output across all tasks.

    AQE detects skew from input size, so it misses keys with only a few thousand rows on each side.
    These keys are found by sampling. The sample affects only the query plan, never the result.
    If ``right`` derives from a ``source`` table, its keys are sampled once and cached for all joins.
    Sampling is skipped if `precheck_hot_keys` or `checkpoint_with_skew_check` has marked that table skew-free.
    """
    on = list(on)
    if left.isStreaming or (
        source in _skew_free_key_columns and _skew_free_key_columns[source] <= set(on)
    ):
        return left.join(right, on)
    hot_keys = (
        _find_hot_keys(right, on)
        if source is None
        else _get_cached_hot_keys(right, on, source)
    )
    if hot_keys is not None:
        hot_keys = _find_hot_keys(
            left.join(broadcast_if_small(hot_keys), on, "left_semi"), on
        )
    if hot_keys is None:
        return left.join(right, on)

    num_partitions = left.sparkSession.sparkContext.defaultParallelism
    salt_counts = broadcast_if_small(
        hot_keys.selectExpr(*on, f"least(count * 8, {8 * num_partitions}) AS _salts"),
        row_count(hot_keys),
    )
    # A checkpoint keeps row ids stable across scans, so they can spread even identical rows over the salts.
    salted_left = checkpoint(left.join(salt_counts, on)).withColumn(
        "_salt", F.monotonically_increasing_id() % F.col("_salts")
    )
    salted_right = right.join(salt_counts, on).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    # Set the partition count explicitly, or Spark would coalesce these small inputs into one partition.
    salted_left, salted_right = (
        side.drop("_salts").repartition(num_partitions, *on, "_salt")
        for side in (salted_left, salted_right)
    )
    unsalted_left, unsalted_right = (
        side.join(salt_counts, on, "left_anti") for side in (left, right)
    )
    return unsalted_left.join(unsalted_right, on).unionByName(
        salted_left.join(salted_right.hint("merge"), [*on, "_salt"]).drop("_salt")
    )


def precheck_hot_keys(keys_by_source: Mapping[DataFrame, DataFrame]) -> None:
    """Sample several source tables at once and mark them skew-free if none has hot keys (the usual case).

    ``keys_by_source`` maps each source to a DataFrame of its key columns, named as in its joins.
    """
    if not (
        unchecked := {
            source: keys_df
            for source, keys_df in keys_by_source.items()
            if source not in _skew_free_key_columns
        }
    ):
        return
    hashed_keys = [
        keys_df.dropna().selectExpr(f"xxhash64({index}, *) AS key")
        for index, keys_df in enumerate(unchecked.values())
    ]
    if _filter_frequent_keys(reduce(DataFrame.union, hashed_keys)).isEmpty():
        _skew_free_key_columns.update(
            {source: set(keys_df.columns) for source, keys_df in unchecked.items()}
        )


def checkpoint_with_skew_check(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Checkpoint ``rows`` and mark the result skew-free if a count-min sketch rules out hot keys in ``key_cols``.

    The sketch has a fixed size. If it is inconclusive, as with millions of rows, joins fall back to sampling.
    """
    sketch_expr = F.count_min_sketch(
        F.xxhash64(*key_cols), eps=2 / _SKETCH_COUNTERS, confidence=0.5, seed=0
    )
    checkpointed, sketch = checkpoint_with_metric(rows, sketch_expr)
    # The sketch has one row of counters, serialized last. The largest is an upper bound on any key's row count.
    if np.frombuffer(sketch[-8 * _SKETCH_COUNTERS :], ">i8").max() < _HOT_KEY_ROWS:
        _skew_free_key_columns[checkpointed] = set(key_cols)
    return checkpointed


def _get_cached_hot_keys(
    rows: DataFrame, key_cols: Sequence[str], source: DataFrame
) -> DataFrame | None:
    lock, cache = _hot_keys_by_source.setdefault(source, (threading.Lock(), {}))
    with lock:
        if tuple(key_cols) not in cache:
            cache[tuple(key_cols)] = _find_hot_keys(rows, key_cols)
    return cache[tuple(key_cols)]


def _find_hot_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame | None:
    """Return the keys that are frequent in a sample, with their sample ``count``, or None if there are none."""
    hot_keys = _filter_frequent_keys(rows.select(*key_cols))
    return None if hot_keys.isEmpty() else checkpoint(hot_keys)


def _filter_frequent_keys(keys_df: DataFrame) -> DataFrame:
    sample_counts = (
        keys_df.sample(_SAMPLE_FRACTION, seed=0)
        .dropna()
        .groupBy(*keys_df.columns)
        .count()
    )
    return sample_counts.filter(F.col("count") >= _HOT_KEY_MIN_SAMPLE_COUNT)


def join_summary(rows: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join ``summary``, which must have at most one row per group and no null keys."""
    groups = SizedGroups(rows, by)
    joined = groups.apply(
        ordinary=lambda subset: subset.join(summary, list(by), "left"),
        oversized=lambda subset: join_broadcast(
            subset, groups.only_oversized(summary), by, "left"
        ),
    )
    return joined.selectExpr(*dict.fromkeys([*rows.columns, *summary.columns]))


def with_group_totals(
    rows: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each expression in ``aggregates``, computed over the row's whole group."""
    group_window = Window.partitionBy(*by)

    def aggregate_and_broadcast(subset: DataFrame) -> DataFrame:
        summary = subset.groupBy(*by).agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
        return join_broadcast(subset, summary, by)

    return SizedGroups(rows, by).apply(
        ordinary=lambda subset: subset.withColumns(
            {name: agg_expr.over(group_window) for name, agg_expr in aggregates.items()}
        ),
        oversized=aggregate_and_broadcast,
    )
