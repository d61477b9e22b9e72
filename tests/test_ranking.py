"""Test row numbers, ntiles and group totals against Python references, under both the regular and the skew plan."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ninefold.operators.classify import with_bivariate_class, with_tiles
from ninefold.operators.ranking import exact_quantiles, with_mean_ranks, with_position
from ninefold.operators.skew import join_summary, with_group_totals
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "g string, name string, x double, y double"
NAMES = [None, "", "Z", "a", "é", "\N{FULLWIDTH TILDE}", "\N{GOTHIC LETTER AHSA}"]
EXTREMES = [
    None,
    -math.inf,
    -1e300,
    -1.0,
    -1e-300,
    0.0,
    1e-300,
    1.0,
    1.0000001,
    1e300,
    math.inf,
]


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    """Return groups of 1 to 19 rows, plus one with a null key, one of extreme values and one of duplicate rows."""
    rng = random.Random(5)

    def make_group(key: str | None, size: int, values: list) -> list[tuple]:
        return [
            (key, rng.choice(NAMES), rng.choice(values), rng.choice(values))
            for _ in range(size)
        ]

    value_pool = [None, *(round(rng.gauss(0, 3), 1) for _ in range(40))]
    small_groups = [
        make_group(f"size {size}", size, value_pool) for size in range(1, 20)
    ]
    return [
        *small_groups,
        make_group(None, 100, value_pool),
        make_group("extreme", 301, EXTREMES),
        [("copies", "a", 1.0, None)] * 200,
    ]


@pytest.fixture
def rows(spark, groups):
    return spark.createDataFrame(
        [row for group in groups for row in group], SCHEMA
    ).repartition(5)


def nulls_first_key(*values: object) -> list[tuple]:
    return [(value is not None, value) for value in values]


def reference_ntiles(group: list[tuple], col_index: int, num_tiles: int) -> list[int]:
    order = sorted(
        range(len(group)),
        key=lambda index: nulls_first_key(group[index][col_index], *group[index]),
    )
    sorted_tiles = sorted(index % num_tiles + 1 for index in range(len(group)))
    return [tile for _, tile in sorted(zip(order, sorted_tiles))]


@pytest.mark.parametrize("tiles", [1, 2, 3, 16, 1000])
def test_bivariate_class_matches_ntile_and_orders_duplicates_consistently(
    rows, groups, either_plan, tiles
):
    expected = [
        (*row, f"{x_tile}.{y_tile}")
        for group in groups
        for row, x_tile, y_tile in zip(
            group, reference_ntiles(group, 2, tiles), reference_ntiles(group, 3, tiles)
        )
    ]
    assert_same_rows(
        with_bivariate_class(rows, "x", "y", ["g"], ["name"], tiles),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("tiles", [1000, 600_000])
def test_skewed_group_matches_ntile_for_large_tile_counts(spark, tiny_tasks, tiles):
    df = spark.range(3456).selectExpr("0 AS g", "id", "round(sin(id), 2) AS x")
    expected = df.selectExpr(
        "*", f"ntile({tiles}) OVER (PARTITION BY g ORDER BY x, id)"
    )
    assert_same_rows(with_tiles(df, {"tile": "x"}, ["g"], ["id"], tiles), expected)


def test_rejects_zero_tiles(rows):
    with pytest.raises(ValueError, match="0 tiles"):
        with_tiles(rows, {"tile": "x"}, ["g"], [], tiles=0)


def test_positive_and_negative_zero_sort_as_equal(spark, either_plan):
    zeros = [("g", f"{i:02d}", -0.0 if i % 2 else 0.0, None) for i in range(30)]
    tiled_df = with_tiles(
        spark.createDataFrame(zeros, SCHEMA), {"tile": "x"}, ["g"], ["name"]
    )
    assert_same_rows(
        tiled_df.select("name", "tile"), [(f"{i:02d}", i // 10 + 1) for i in range(30)]
    )


def test_skewed_group_is_tiled_without_shuffling_rows(spark, tiny_tasks):
    df = spark.range(3000).selectExpr(
        "0 AS g", "id", "sin(id) AS x", "spark_partition_id() AS home"
    )
    tiled_df = with_tiles(df, {"tile": "x"}, ["g"], ["id"])
    assert tiled_df.filter(F.col("home") != F.spark_partition_id()).collect() == []
    assert_same_rows(
        tiled_df.groupBy("tile").count(), [(1, 1000), (2, 1000), (3, 1000)]
    )


def test_skewed_group_in_single_partition_is_repartitioned(spark, tiny_tasks):
    df = spark.range(3000, numPartitions=1).selectExpr("0 AS g", "1D AS x")
    tiled_df = with_tiles(df, {"tile": "x"}, ["g"], [])
    partition_sizes = [
        count for _, count in tiled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2 * 3000 / spark.sparkContext.defaultParallelism
    assert_same_rows(
        tiled_df.groupBy("tile").count(), [(1, 1000), (2, 1000), (3, 1000)]
    )


def test_positions_are_consecutive_and_unique(rows, groups, either_plan):
    expected = [
        (*row, position, len(group))
        for group in groups
        for position, row in enumerate(
            sorted(group, key=lambda row: nulls_first_key(*row)), 1
        )
    ]
    assert_same_rows(
        with_position(rows, ["g"], ["name", "x", "y"]), expected, tolerance=0
    )


def test_ties_get_mean_rank(rows, groups, either_plan):
    def mean_rank(row: tuple, group: list[tuple], col_index: int) -> float:
        values = sorted(nulls_first_key(*(other[col_index] for other in group)))
        (sort_key,) = nulls_first_key(row[col_index])
        return values.index(sort_key) + (values.count(sort_key) + 1) / 2

    expected = [
        (*row, mean_rank(row, group, 2), mean_rank(row, group, 3))
        for group in groups
        for row in group
    ]
    assert_same_rows(
        with_mean_ranks(rows, ["g"], {"x_rank": "x", "y_rank": "y"}),
        expected,
        tolerance=0,
    )


def test_exact_quantiles_use_nearest_rank(rows, groups, either_plan):
    quantiles = {
        "lowest": Fraction(1, 1000),
        "third": Fraction(1, 3),
        "highest": Fraction(1),
    }
    expected = [
        (
            group[0][0],
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for group in groups
        if (values := sorted(row[2] for row in group if row[2] is not None))
    ]
    assert_same_rows(
        exact_quantiles(rows, "x", ["g"], quantiles), expected, tolerance=0
    )


def test_group_totals_are_added_to_every_row(rows, groups, either_plan):
    expected = [
        (*row, len(group), sum(other[2] is None for other in group))
        for group in groups
        for row in group
    ]
    totals = {"size": F.count("*"), "gaps": F.count_if(F.isnull("x"))}
    assert_same_rows(with_group_totals(rows, ["g"], totals), expected, tolerance=0)


def test_join_summary_matches_left_join(rows, either_plan):
    summary_df = rows.filter("g != 'copies'").groupBy("g").count()
    assert_same_rows(
        join_summary(rows, summary_df, ["g"]),
        rows.join(summary_df, "g", "left"),
        tolerance=0,
    )


def test_skewed_group_totals_avoid_window(rows, tiny_tasks):
    assert "Window" not in get_physical_plan(
        with_group_totals(rows.filter("g = 'copies'"), ["g"], {"size": F.count("*")})
    )
