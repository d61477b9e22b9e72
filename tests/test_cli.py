"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import shutil

import pytest

from ninefold.cli import main
from ninefold.jobs import get_all_jobs
from tests.support import assert_same_rows, run_sql_equivalent
from tests.worked_example import CSV_TEXTS, write_example


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its saved result."""

    def run_command(*args: object):
        result_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*map(str, args), "--save", result_path])
        return spark.read.parquet(result_path)

    return run_command


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_run_accepts_study_and_job_specific_options(result_of, small_data):
    tiles_df = result_of(
        "run",
        "county_rate_quintiles",
        "--data",
        small_data,
        "--first-year",
        2011,
        "--tiles",
        2,
    )
    assert_same_rows(tiles_df.select("year", "tile").distinct(), [(2011, 1), (2011, 2)])


def test_result_is_printed_when_not_saved(spark, small_data, capsys):
    main(["run", "layer_catalog", "--data", small_data, "--rows", "50"])
    assert "county_suicide_unemployment_diff_geo_10_11" in capsys.readouterr().out


def test_publish_builds_atlas_from_csv_and_sqlite_files(result_of, tmp_path):
    sources = [
        f"{name}={location}" for name, location in write_example(tmp_path).items()
    ]
    options = [
        "--last-year",
        2009,
        "--county-state",
        "Alder",
        "--also",
        "shapefile",
        "--also",
        "geojson",
    ]
    totals = result_of(
        "publish", *sources, "--output", tmp_path / "atlas", *options
    ).collect()
    assert sum(row.feature_count for row in totals) == 22
    for row in totals:
        assert any(
            (tmp_path / "atlas" / "shapefiles" / "0001" / row.layer).glob("*.shp")
        )
        assert any(
            (tmp_path / "atlas" / "geojson" / f"layer={row.layer}").glob("part-*")
        )


def test_export_reads_previously_stored_layers(result_of, small_data, tmp_path):
    stored_df = result_of(
        "run",
        "state_change_layers",
        "--data",
        small_data,
        "--output",
        tmp_path / "stored",
    )
    legends = result_of(
        "export", tmp_path / "stored", "--output", tmp_path / "export"
    ).collect()
    assert (
        len(legends) == 4 * 9
        and sum(row.feature_count for row in legends) == stored_df.count()
    )


def test_add_year_accepts_years_in_any_order(result_of, small_data, tmp_path):
    for year in (2009, 2007, 2011, 2008, 2010):
        changes_df = result_of(
            "add-year", year, "--data", small_data, "--output", tmp_path
        )
    assert_same_rows(
        changes_df, run_sql_equivalent("county_change_classes", small_data)
    )


@pytest.mark.parametrize("command", [["load-deaths"], ["stream", "deaths-files"]])
def test_delivery_loads_in_batch_or_streaming_mode(result_of, tmp_path, command):
    (tmp_path / "inbox" / "deaths").mkdir(parents=True)
    (tmp_path / "inbox" / "deaths" / "all.csv").write_text(CSV_TEXTS["state_deaths"])
    assert (
        result_of(*command, tmp_path / "inbox", "--output", tmp_path / "store").count()
        == 16
    )


def test_stream_static_join_requires_data_option(result_of, small_data, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_data}/county_deaths.parquet", tmp_path / "inbox")
    command = [
        "stream",
        "county-rates",
        tmp_path / "inbox",
        "--output",
        tmp_path / "store",
    ]
    with pytest.raises(SystemExit):
        result_of(*command)
    rates_df = result_of(*command, "--data", small_data)
    assert_same_rows(rates_df, run_sql_equivalent("county_suicide_rates", small_data))
