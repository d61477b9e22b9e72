"""Tests for the output that entry points write to storage, including after reruns or interruptions."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ninefold.plans.layers import (
    get_catalog_table,
    county_change_layers,
    state_annual_layers,
)
from ninefold.plans.new_year import add_year, write_county_classes
from ninefold.plans.stages import ANNUAL_STAGES, CHANGE_STAGES, build_stage_tables
from ninefold.plans.states import all_cause_classes, state_annual_classes
from ninefold.plans.views import county_year_view, state_change_view, state_panel_sorted
from ninefold.sources.layouts import ATLAS_SOURCES
from ninefold.sources.store import Store
from ninefold.sources.tables import read_sources
from ninefold.study import Study
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql_equivalent,
    write_tables,
)


@pytest.fixture
def sources(spark, small_data):
    return read_sources(spark, small_data, *ATLAS_SOURCES)


def list_stored_layers(store: Store) -> list[str]:
    return sorted(
        path.name.removeprefix("layer=") for path in Path(store.root).glob("*/layer=*")
    )


def list_registered_layers(store: Store) -> list[str]:
    return sorted(
        row.f_table_name
        for row in get_catalog_table(store)
        .read()
        .filter("origin != 'source'")
        .collect()
    )


def read_column_in_file_order(directory: str, column: str) -> list:
    return [
        value
        for path in sorted(list_data_files(directory))
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


def test_stage_tables_are_partitioned_by_year(spark, small_data, store):
    build_stage_tables(spark, small_data, Study(2008, 2010), store.root)
    partition_counts = {
        stage: len(list(Path(store.root, stage).glob("*=*")))
        for stage in [*ANNUAL_STAGES, *CHANGE_STAGES]
    }
    assert partition_counts == {
        **dict.fromkeys(ANNUAL_STAGES, 3),
        **dict.fromkeys(CHANGE_STAGES, 2),
    }
    assert list_stored_layers(store) == list_registered_layers(store)


def test_separately_built_layer_families_share_one_catalog(spark, small_data, store):
    state_annual_layers(spark, small_data, output=store.root)
    county_change_layers(spark, small_data, output=store.root)
    state_annual_layers(spark, small_data, Study(2010, 2011), store.root)
    assert len(list_stored_layers(store)) == 2 + 4 and list_stored_layers(
        store
    ) == list_registered_layers(store)


def test_add_year_does_not_rewrite_existing_partitions(sources, small_data, store):
    write_county_classes(sources, store, Study(2007, 2010))
    files_before = list_data_files(store.root)
    add_year(sources, store, 2011)
    assert {
        path.parent.name for path in list_data_files(store.root) ^ files_before
    } == {"year=2011", "year_to=2011"}
    assert_same_rows(
        store.table("county_annual_classes").read(),
        run_sql_equivalent("county_annual_classes", small_data),
    )


def test_year_partitions_are_sorted_by_state_across_files(
    spark, medium_data, store, tiny_tasks
):
    state_annual_classes(spark, medium_data, output=store.root)
    state_panel_sorted(spark, medium_data, output=store.root)
    assert len(list_data_files(f"{store.root}/state_panel_sorted")) > 5
    for year in Study().years:
        names = read_column_in_file_order(
            f"{store.root}/state_annual_classes/year={year}", "state"
        )
        positions = read_column_in_file_order(
            f"{store.root}/state_panel_sorted/year={year}", "row_position"
        )
        assert names == sorted(names) and positions == list(range(1, len(names) + 1))


def test_view_columns_are_suffixed_with_selected_year(spark, small_data):
    counties_df = county_year_view(spark, small_data, year=2011)
    assert "suicide_percent_11" in counties_df.columns and {
        row.year for row in counties_df.collect()
    } == {2011}
    assert state_change_view(spark, small_data, year=2007).columns[2:4] == [
        "population_07",
        "population_08",
    ]


def test_similar_cause_names_get_distinct_partitions(spark, store, tmp_path):
    causes = ["a b", "a-b", "a" * 101, "a" * 102]
    deaths = [
        {"state": "Elm", "data_year": 2007, "cause_name": cause} for cause in causes
    ]
    other_tables = {
        "state_population": [{"state_name": "Elm"}],
        "state_unemployment": [{"state": "Elm"}],
    }
    all_cause_classes(
        spark,
        write_tables(tmp_path / "data", {"state_deaths": deaths, **other_tables}),
        output=store.root,
    )
    assert len(list(Path(store.root).glob("all_cause_classes/cause=*"))) == 4
