"""Exact positions, ranks and quantiles within groups of any size. All sorts are ascending, with nulls first."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ninefold.functions.measures import histogram_bin
from ninefold.operators.skew import SizedGroups, join_broadcast, with_group_totals
from ninefold.runtime import checkpoint

POSITION = "position"
GROUP_SIZE = "group_size"


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    groups = SizedGroups(df, by)
    return groups.apply(
        ordinary=lambda subset: _position_by_window(subset, by, order_by),
        oversized=lambda subset: position_by_range_partition(
            subset, by, [*order_by, groups.row_id]
        ),
    )


def with_mean_ranks(
    df: DataFrame, by: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add a rank column for each output name and value column in ``rank_cols``. Ties get their average rank."""
    groups = SizedGroups(df, by)

    def rank_by_window(subset: DataFrame) -> DataFrame:
        for rank_col, value_col in rank_cols.items():
            window = Window.partitionBy(*by).orderBy(value_col)
            subset = subset.withColumn(
                rank_col, (F.rank().over(window) + F.count("*").over(window)) / 2
            )
        return subset

    def rank_by_range_partition(subset: DataFrame) -> DataFrame:
        for rank_col, value_col in rank_cols.items():
            positioned = position_by_range_partition(
                subset, by, [value_col, groups.row_id]
            )
            tie_bounds = with_group_totals(
                positioned,
                [*by, value_col],
                {"_first": F.min(POSITION), "_last": F.max(POSITION)},
            )
            subset = tie_bounds.selectExpr(
                *subset.columns, f"(_first + _last) / 2 AS {rank_col}"
            )
        return subset

    return groups.apply(ordinary=rank_by_window, oversized=rank_by_range_partition)


def exact_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """For each named quantile q, return the value at position ``ceil(q * n)`` of each group's n non-null values."""
    target_positions = {
        name: F.expr(
            f"({GROUP_SIZE} * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator}"
        )
        for name, quantile in quantiles.items()
    }

    def contains_target(first: Column, last: Column) -> Column:
        return F.exists(
            F.array(*target_positions.values()),
            lambda position: position.between(first, last),
        )

    positioned = SizedGroups(
        df.filter(F.col(value_col).isNotNull()).select(*by, value_col), by
    ).apply(
        ordinary=lambda subset: _position_by_window(subset, by, [value_col]),
        oversized=lambda subset: rows_near_positions(
            subset, by, [value_col], contains_target
        ),
    )
    agg_exprs = [
        F.max(F.when(F.col(POSITION) == position, F.col(value_col))).alias(name)
        for name, position in target_positions.items()
    ]
    return positioned.groupBy(*by).agg(*agg_exprs)


def rows_near_positions(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    contains_target: Callable[[Column, Column], Column],
) -> DataFrame:
    """Like `with_position` for oversized groups, but return only the rows at or near the target positions.

    Builds an exact histogram of the first ``order_by`` column, which must be numeric, and sorts only the bins
    that contain a target. ``contains_target`` takes a bin's first and last position and may use ``group_size``.
    """
    binned = df.withColumn("_bin", histogram_bin(order_by[0], width=0.001))
    group_window = Window.partitionBy(*by)
    histogram = (
        binned.groupBy(*by, "_bin")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_bin")) - F.col("_rows"),
        )
        .withColumn(GROUP_SIZE, F.sum("_rows").over(group_window))
    )
    is_target_bin = contains_target(
        F.col("_before") + 1, F.col("_before") + F.col("_rows")
    )
    # Safe to broadcast: at most one bin per target position of each oversized group.
    target_bins = histogram.filter(is_target_bin).selectExpr(
        *by, "_bin", "_before", f"{GROUP_SIZE} AS _size"
    )
    positioned = with_position(
        join_broadcast(binned, target_bins, [*by, "_bin"]), [*by, "_bin"], order_by
    )
    return positioned.selectExpr(
        *df.columns, f"_before + {POSITION} AS {POSITION}", f"_size AS {GROUP_SIZE}"
    )


def _position_by_window(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*by).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            POSITION: F.row_number().over(ordered_window).cast("bigint"),
            GROUP_SIZE: F.count("*").over(unbounded_window),
        }
    )


def position_by_range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` to oversized groups using a distributed sort.

    ``order_by`` must end with a unique id, so that even identical rows can be split across partitions.
    A row's position is its position within its sorted partition plus its group's row count in earlier partitions.
    """
    # Range boundaries come from a sample, so checkpoint to fix the partitions before counting their rows.
    sorted_df = checkpoint(
        df.orderBy(*by, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Safe to broadcast: at most one row per partition plus one per oversized group.
    partition_counts = sorted_df.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    group_window = Window.partitionBy(*by)
    offsets = partition_counts.select(
        *by,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias(GROUP_SIZE),
    )
    joined = join_broadcast(sorted_df, offsets, [*by, "_slice"])
    return joined.selectExpr(*df.columns, f"_serial + _shift AS {POSITION}", GROUP_SIZE)
