"""Tests for the physical plan properties that keep jobs fast on large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ninefold.maps.tiles import compute_pixel_runs
from ninefold.operators.skew import broadcast_if_small, prepare_for_skew_join
from ninefold.operators.spelling import suggest_spellings
from ninefold.plans import counties, states
from ninefold.plans.layers import FAMILIES, union_boundaries
from ninefold.plans.trends import top_rate_rises
from ninefold.plans.views import county_year_view
from ninefold.quality.boundaries import boundary_validation
from ninefold.sources.layouts import LAYER_SOURCES
from ninefold.sources.tables import read_sources
from ninefold.study import Study
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def sources(spark, small_data):
    return read_sources(spark, small_data, *LAYER_SOURCES)


def operators(plan: str, name_pattern: str) -> list[str]:
    """Return the details section of each plan operator whose name matches ``name_pattern``."""
    return [
        details
        for details in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {name_pattern}\b", details)
    ]


def test_death_filters_are_pushed_down_and_unused_columns_are_pruned(sources):
    for build_panel, cause_column in (
        (states.panel, "cause_name"),
        (counties.panel, "injury_intent"),
    ):
        scans = "".join(
            operators(
                get_physical_plan(build_panel(sources, Study(2008, 2009))),
                "Scan parquet",
            )
        )
        assert (
            f"EqualTo({cause_column},Suicide)" in scans
            and "GreaterThanOrEqual(data_year,2008)" in scans
        )
        assert "notes" not in scans and "_2009" in scans and "_2010" not in scans


def test_names_are_title_cased_once_per_source_row(sources):
    assert get_physical_plan(states.panel(sources, Study())).count("initcap") == 2


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_layers_are_ranked_without_geometry_and_built_without_python_udfs(
    sources, family
):
    classes_df = family.classes(family.grain.panel(sources, Study()))
    plan = get_physical_plan(family.features(classes_df, sources, Study()))
    windows = operators(plan, "Window")
    assert len(windows) == 2 and "geom" not in "".join(windows)
    assert not re.search("Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_year_view_uses_partition_pruning(spark, small_data):
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2009",
        get_physical_plan(county_year_view(spark, small_data)),
    )


def test_top_rate_rises_applies_partial_group_limit_before_shuffle(spark, small_data):
    limits = operators(
        get_physical_plan(top_rate_rises(spark, small_data)), "WindowGroupLimit"
    )
    assert any("Partial" in details for details in limits)


def test_boundaries_are_decoded_once_and_pixels_are_not_shuffled(
    spark, small_data, sources
):
    validation_plan = get_physical_plan(boundary_validation(spark, small_data))
    assert validation_plan.count("decode(") == len(
        operators(validation_plan, "Scan parquet")
    )
    assert (
        len(
            operators(
                get_physical_plan(
                    compute_pixel_runs(union_boundaries(sources), max_zoom=3)
                ),
                "Exchange",
            )
        )
        == 1
    )


def test_exploded_spellings_are_not_broadcast_even_for_small_input(sources):
    names_df = sources["county_unemployment"].select("county")
    joins = operators(
        get_physical_plan(suggest_spellings(names_df, names_df, "county")), r"\w+Join"
    )
    assert [
        "SortMergeJoin" in details for details in joins if "signature" in details
    ] == [True]


def test_skewed_partition_is_split_in_join_with_aggregate(spark, tiny_tasks):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key", "left")
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_settings):
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_long_keys_are_not_broadcast_despite_low_row_count(spark, tiny_tasks):
    for key_length, expected_join in (
        (10, "BroadcastHashJoin"),
        (100_000, "SortMergeJoin"),
    ):
        keys_df = spark.range(1000).selectExpr(
            f"lpad(string(id), {key_length}, '0') AS name"
        )
        names_df = spark.range(10).selectExpr("string(id) AS name")
        assert expected_join in get_physical_plan(
            names_df.join(broadcast_if_small(keys_df, count=1000), "name", "left_anti")
        )


def test_keys_are_broadcast_only_below_row_limit(spark, tiny_tasks):
    for num_keys, expected_join in (
        (1000, "BroadcastHashJoin"),
        (1_000_000, "SortMergeJoin"),
    ):
        keys_df = spark.range(num_keys).select((F.col("id") * 2).alias("id"))
        assert expected_join in get_physical_plan(
            spark.range(10).join(broadcast_if_small(keys_df), "id", "left_anti")
        )
