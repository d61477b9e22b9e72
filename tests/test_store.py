"""Tests for stored tables: overwrite semantics, keyed updates and recovery from interrupted writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ninefold.operators.skew import MAX_BROADCAST_ROWS
from ninefold.runtime import checkpoint
from ninefold.sources.keyed import KeyedTable, filter_by_keys
from ninefold.sources.store import IncompleteTableError
from tests.support import (
    assert_same_rows,
    list_data_files,
    with_injected_failure,
    expect_injected_failure,
    get_physical_plan,
    session_settings,
)


@pytest.fixture
def figures(spark):
    return spark.range(12).selectExpr(
        "id", "int(2007 + id % 3) AS year", "'old' AS version"
    )


def test_write_overwrites_all_years_even_in_dynamic_overwrite_mode(
    spark, store, figures
):
    store.write_years("figures", figures, range(2007, 2010))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        stored_df = store.write_years("figures", figures.filter("year = 2009"), [2009])
    assert_same_rows(stored_df, figures.filter("year = 2009"))


def test_empty_year_partition_can_be_read_directly(spark, store, figures):
    store.write_years("figures", figures, range(2007, 2011))
    empty_year_df = spark.read.parquet(f"{store.root}/figures/year=2010")
    assert (empty_year_df.columns, empty_year_df.count()) == (["id", "version"], 0)


def test_write_refuses_to_overwrite_unmanaged_directory(store, figures):
    notes_path = Path(store.root, "figures", "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("mine")
    with pytest.raises(FileExistsError):
        store.table("figures").write(figures)
    assert notes_path.read_text() == "mine"


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    store, figures
):
    table = store.table("figures", "year")
    table.write(figures)
    untouched_files = list_data_files(table.partition_folder((2007,)))
    updates_df = figures.filter("id = 1").withColumn("version", F.lit("new"))
    table.replace_partitions(updates_df, [(2008,), (2009,)])
    assert_same_rows(table.read(), figures.filter("year = 2007").union(updates_df))
    assert list_data_files(table.partition_folder((2007,))) == untouched_files


def test_interrupted_write_blocks_reads_and_other_writes_until_retried(store, figures):
    table = store.table("figures", "year")
    table.write(figures)
    with expect_injected_failure():
        table.replace_partitions(
            with_injected_failure(figures.filter("year = 2008"), "version"), [(2008,)]
        )
    with pytest.raises(IncompleteTableError):
        table.read()
    with pytest.raises(IncompleteTableError, match="repeat that first"):
        table.replace_partitions(figures.filter("year = 2009"), [(2009,)])
    table.replace_partitions(figures.filter("year = 2008"), [(2008,)])
    assert_same_rows(table.read(), figures)


def test_registered_table_reflects_later_writes(spark, store, figures):
    table = store.table("figures", "year")
    for df in (figures.filter("year < 2009"), figures.filter("year > 2007")):
        table.write(df)
        assert table.register("published") == "published.figures"
        assert_same_rows(spark.table("published.figures").select(*figures.columns), df)


def test_keyed_update_writes_only_changed_rows(spark, store):
    df = spark.range(50_000).selectExpr("id", "sha1(string(id)) AS version")
    table = KeyedTable(store, "figures", key=["id"], cluster_by="id")
    table.rebuild(df)
    initial_files = list_data_files(store.root)
    snapshot_df = table.read()
    table.replace(
        df.filter("id IN (4, 5)"),
        df.filter("id = 4").withColumn("version", F.lit("new")),
    )
    added_files = list_data_files(store.root) - initial_files
    assert (
        sum(file.stat().st_size for file in added_files)
        < sum(file.stat().st_size for file in initial_files) / 500
    )

    result_df = filter_by_keys(table.read(), checkpoint(spark.range(4, 6)))
    assert_same_rows(result_df, [(4, "new")])
    assert "In(id, [4,5])" in get_physical_plan(result_df) and (
        table.read().count(),
        snapshot_df.count(),
    ) == (49_999, 50_000)


def test_keyed_updates_are_compacted_and_atomic(spark, store):
    table = KeyedTable(store, "figures", key=["id"])
    expected = dict.fromkeys(range(40), 0)
    table.rebuild(spark.range(40, numPartitions=1).selectExpr("id", "0 AS version"))
    for version in range(1, 10):
        keys_df = spark.range(version % 5, version % 5 + 2, numPartitions=1)
        table.replace(
            keys_df,
            keys_df.filter(f"id = {version % 5}").selectExpr(
                "id", f"{version} AS version"
            ),
        )
        expected[version % 5] = version
        expected.pop(version % 5 + 1, None)
        assert_same_rows(table.read(), expected.items())
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    with expect_injected_failure():
        table.replace(
            keys_df,
            with_injected_failure(keys_df.selectExpr("id", "-1 AS version"), "version"),
        )
    assert_same_rows(table.read(), expected.items())


def test_update_of_most_keys_writes_rows_once(spark, store):
    df = spark.range(1000).selectExpr(
        "nullif(id % 100, 0) AS area", "id", "'old' AS version"
    )
    table = KeyedTable(store, "figures", key=["area"])
    table.rebuild(df)
    initial_files = list_data_files(store.root)
    updates_df = df.filter("area > 1").withColumn("version", F.lit("new"))
    table.replace(updates_df.select("area").distinct(), updates_df)
    added_df = spark.read.parquet(
        *map(str, list_data_files(store.root) - initial_files)
    )
    assert added_df.filter("version = 'new'").count() == 980
    assert_same_rows(
        table.read(), updates_df.union(df.filter("area IS NULL OR area = 1"))
    )


def test_large_table_with_few_keys_is_read_without_shuffle(spark, store):
    def make_df(area: int, count: int):
        return spark.range(count).selectExpr(f"{area} AS area")

    table = KeyedTable(store, "figures", key=["area"])
    table.rebuild(make_df(1, 3 * MAX_BROADCAST_ROWS))
    table.replace(make_df(2, 1), make_df(2, MAX_BROADCAST_ROWS))
    assert "SortMergeJoin" not in get_physical_plan(table.read())
    assert table.read().count() == 4 * MAX_BROADCAST_ROWS
