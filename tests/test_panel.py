"""Tests for reshaping panel data and computing year-over-year changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ninefold.operators.panel import (
    join_wide,
    unpivot_years,
    with_next_year,
    compute_year_changes,
)
from ninefold.operators.skew import checkpoint_with_skew_check, precheck_hot_keys
from ninefold.plans import states
from tests.support import assert_same_rows, spark_jobs

SCHEMA = "area string, year int, value bigint"
EDGE_CASE_ROWS = [
    ("gap", 2007, 1),
    ("gap", 2009, 2),
    ("twice", 2007, 3),
    ("twice", 2007, 3),
    ("twice", 2008, None),
    ("twice", 2008, 5),
    ("undated", None, 6),
    ("last", 2**31 - 1, 7),
]


def reference_changes(rows: list[tuple]) -> list[tuple]:
    return [
        (
            area,
            year,
            year + 1,
            None if None in (value, next_value) else next_value - value,
        )
        for area, year, value in rows
        for next_area, next_year, next_value in rows
        if None not in (area, year) and (next_area, next_year) == (area, year + 1)
    ]


def test_join_wide_matches_join_with_unpivoted_table(spark):
    wide_df = spark.createDataFrame(
        [("twice", 1.0, None), ("twice", 2.0, 3.0)], "area string, a double, b double"
    )
    panel_df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA)
    expected_df = panel_df.join(
        unpivot_years(wide_df, ["area"], {2007: "a", 2008: "b"}, "cell"),
        ["area", "year"],
    )
    assert expected_df.count() == 8
    assert_same_rows(
        join_wide(
            panel_df, wide_df, ["area"], {2008: F.col("b"), 2007: F.col("a")}, "cell"
        ),
        expected_df,
    )


def test_year_changes_pair_all_rows_from_consecutive_years_only(spark):
    changes_df = compute_year_changes(
        spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA), ["area"], subtract=["value"]
    )
    assert_same_rows(changes_df, reference_changes(EDGE_CASE_ROWS))


@pytest.mark.parametrize("sketched", [False, True])
def test_hot_key_pairs_are_distributed_across_partitions(spark, tiny_tasks, sketched):
    rows = EDGE_CASE_ROWS + [
        (area, 2007 + i % 2, i % 5) for area in ("hot", None) for i in range(1000)
    ]
    rows += [("one-sided", 2007, 1), *[("one-sided", 2008, 2)] * 500]
    panel_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    changes_df = compute_year_changes(
        checkpoint_with_skew_check(panel_df, ["area"]) if sketched else panel_df,
        ["area"],
        subtract=["value"],
    )
    assert_same_rows(changes_df, reference_changes(rows))
    partition_ids_df = (
        changes_df.filter("area = 'hot'").select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("broadcast_limit", [0, 500_000])
def test_many_to_many_boundary_join_distributes_hot_key_across_tasks(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("ninefold.operators.skew.MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.range(2010, numPartitions=1).selectExpr(
        "id", "if(id < 2000, 'Elm', string(id)) AS state"
    )
    boundaries_df = df.selectExpr(
        "id AS ogc_fid", "binary('') AS geom", "id AS fid", "state AS state_name"
    )
    precheck_hot_keys(
        states.join_keys(
            {
                "state_boundaries": boundaries_df,
                "state_unemployment": df.distinct().limit(5),
            }
        )
    )
    features_df = states.with_boundaries(df, boundaries_df).withColumn(
        "task", F.spark_partition_id()
    )
    task_stats = (
        features_df.groupBy("task")
        .agg(F.count("*"), F.sum(F.col("id") * F.col("fid")))
        .collect()
    )
    _, counts, products = zip(*task_stats)
    assert (sum(counts), sum(products)) == (
        2000**2 + 10,
        sum(range(2000)) ** 2 + sum(n * n for n in range(2000, 2010)),
    )
    assert max(counts) < 3 * 2000**2 / spark.sparkContext.defaultParallelism


def test_sampling_is_skipped_when_checkpoint_finds_no_skew(spark):
    panel_df = checkpoint_with_skew_check(
        spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA), ["area"]
    )
    with spark_jobs(spark) as job_ids:
        changes_df = compute_year_changes(panel_df, ["area"], subtract=["value"])
    assert job_ids == []
    assert_same_rows(changes_df, reference_changes(EDGE_CASE_ROWS))


def test_with_next_year_pairs_only_consecutive_years(spark):
    paired_df = with_next_year(
        spark.createDataFrame(EDGE_CASE_ROWS[:6], SCHEMA), ["area"]
    )
    differences_df = paired_df.selectExpr(
        "area", "year", "later.year", "later.value - value"
    )
    assert_same_rows(differences_df, reference_changes(EDGE_CASE_ROWS))
