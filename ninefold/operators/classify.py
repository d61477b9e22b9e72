"""Equal-count quantile buckets (tiles) and the bivariate classes that combine two of them.

Ordinary groups use ``ntile``. Oversized groups avoid a full sort and shuffle: the last row of each
tile is broadcast, and every row finds its tile by binary search over these boundary rows. If there are too
many boundary rows to broadcast, a distributed sort is used instead. All strategies produce the same tiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ninefold.functions.classes import class_label
from ninefold.operators.ranking import (
    GROUP_SIZE,
    POSITION,
    position_by_range_partition,
    rows_near_positions,
)
from ninefold.operators.skew import MAX_BROADCAST_ROWS, SizedGroups, join_broadcast


def with_tiles(
    rows: DataFrame,
    values: Mapping[str, str],
    by: Sequence[str],
    ties: Sequence[str],
    tiles: int = 3,
) -> DataFrame:
    """Add a column per entry of ``values`` with the row's tile for that measure within its group; 1 is the lowest.

    The measures must share one numeric type. Tiles are assigned by position, and the first ``n mod tiles``
    get one extra row, so equal values can fall in different tiles. Ties are broken by ``ties``, then by the
    other measures. Duplicate rows are ordered consistently across measures. Nulls sort first.
    """
    if tiles < 1:
        raise ValueError(f"cannot form {tiles} tiles")
    if tiles == 1:
        return rows.withColumns(dict.fromkeys(values, F.lit(1)))
    groups = SizedGroups(rows, by)
    ties = list(dict.fromkeys([*ties, *values.values(), groups.row_id]))
    oversized_strategy = (
        _tiles_by_boundary_rows
        if groups.oversized_count * tiles <= MAX_BROADCAST_ROWS
        else _tiles_by_sorting
    )
    return groups.apply(
        ordinary=lambda df: _tiles_by_window(df, values, by, ties, tiles),
        oversized=lambda df: oversized_strategy(df, values, by, ties, tiles),
    )


def with_bivariate_class(
    rows: DataFrame,
    first_col: str,
    second_col: str,
    by: Sequence[str],
    ties: Sequence[str],
    tiles: int = 3,
) -> DataFrame:
    """Add ``bimode``: the row's tiles for ``first_col`` and ``second_col``, joined by a dot. See `with_tiles`."""
    measures = {"_first_tile": first_col, "_second_tile": second_col}
    tiled = with_tiles(rows, measures, by, ties, tiles)
    return tiled.withColumn("bimode", class_label(*map(F.col, measures))).drop(
        *measures
    )


def _tiles_by_window(
    rows: DataFrame,
    values: Mapping[str, str],
    by: Sequence[str],
    ties: Sequence[str],
    tiles: int,
) -> DataFrame:
    """Assign tiles with ``ntile``, using one shuffle in total and one sort per measure."""
    window = Window.partitionBy(*by)
    return rows.withColumns(
        {
            name: F.ntile(tiles).over(window.orderBy(value, *ties))
            for name, value in values.items()
        }
    )


def _tiles_by_boundary_rows(
    rows: DataFrame,
    values: Mapping[str, str],
    by: Sequence[str],
    ties: Sequence[str],
    tiles: int,
) -> DataFrame:
    def contains_tile_boundary(first: Column, last: Column) -> Column:
        return _ntile_at_position(first, tiles) < _ntile_at_position(
            F.least(last + 1, F.col(GROUP_SIZE)), tiles
        )

    tie_breaker = F.struct(*ties).alias("_ties")
    unpivoted = rows.select(
        *by,
        F.posexplode(F.array(*values.values())).alias("_measure", "_value"),
        tie_breaker,
    )
    sort_keys = [
        F.when(F.col("_measure") == index, F.struct("_value", "_ties"))
        for index in range(len(values))
    ]
    boundary_rows = (
        rows_near_positions(
            unpivoted, [*by, "_measure"], ["_value", "_ties"], contains_tile_boundary
        )
        .filter(contains_tile_boundary(F.col(POSITION), F.col(POSITION)))
        .groupBy(*by)
        .agg(
            F.array(
                *(F.sort_array(F.collect_list(sort_key)) for sort_key in sort_keys)
            ).alias("_last_rows")
        )
    )

    def binary_search_step(index: int, name: str, step: int) -> Column:
        row_key = F.struct(F.col(values[name]).alias("_value"), tie_breaker)
        is_past_boundary = row_key > F.get(
            F.col("_last_rows")[index], F.col(name) + (step - 2)
        )
        return F.col(name) + F.when(is_past_boundary, step).otherwise(0)

    tiled = join_broadcast(rows, boundary_rows, by, "left").withColumns(
        dict.fromkeys(values, F.lit(1))
    )
    for power in reversed(range((tiles - 1).bit_length())):
        tiled = tiled.withColumns(
            {
                name: binary_search_step(index, name, 2**power)
                for index, name in enumerate(values)
            }
        )
    return tiled.drop("_last_rows")


def _tiles_by_sorting(
    rows: DataFrame,
    values: Mapping[str, str],
    by: Sequence[str],
    ties: Sequence[str],
    tiles: int,
) -> DataFrame:
    for name, value in values.items():
        ranked = position_by_range_partition(rows, by, [value, *ties])
        rows = ranked.withColumn(name, _ntile_at_position(F.col(POSITION), tiles)).drop(
            POSITION, GROUP_SIZE
        )
    return rows


def _ntile_at_position(position: Column, tiles: int) -> Column:
    """Return the ``ntile`` value for a position in a group of ``group_size`` rows."""
    base_size = F.expr(f"{GROUP_SIZE} div {tiles}")
    num_larger_tiles = F.col(GROUP_SIZE) % tiles
    index_if_larger = F.call_function("div", position - 1, base_size + 1)
    index_if_smaller = F.call_function(
        "div", position - 1 - num_larger_tiles, F.greatest(base_size, F.lit(1))
    )
    return (
        F.when(index_if_larger < num_larger_tiles, index_if_larger).otherwise(
            index_if_smaller
        )
        + 1
    ).cast("int")
