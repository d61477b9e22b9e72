"""Test that streaming output matches the batch equivalent regardless of input order, failures and restarts."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ninefold.ingest.deliveries import read_delivery_stream
from ninefold.sources.layouts import COUNTY_LAYER_SOURCES
from ninefold.sources.tables import read_source, read_sources
from ninefold.streaming.appends import (
    build_county_rates_stream,
    build_deaths_ingest_stream,
)
from ninefold.streaming.feeds import (
    COUNTY_DEATHS_SCHEMA,
    REVISIONS_SCHEMA,
    run_available_now,
    read_parquet_stream,
)
from ninefold.streaming.live_layers import LiveCountyLayers
from ninefold.streaming.summaries import (
    latest_revisions_stream,
    revision_activity_stream,
)
from tests.plain_csv import expected_deaths
from tests.support import (
    assert_same_rows,
    list_data_files,
    with_injected_failure,
    inject_table_write_failure,
    expect_injected_failure,
    read_rows,
    run_sql_equivalent,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def feed(spark, inbox):
    return read_parquet_stream(
        spark, str(inbox), REVISIONS_SCHEMA, max_files_per_batch=1
    )


def shuffle_into_thirds(data_dir: str, table_name: str) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[start::3]) for start in range(3)]


def write_to_inbox(inbox: Path, *tables: pa.Table) -> None:
    for table in tables:
        pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")


def run_with_a_failed_batch(
    stream_factory, inbox: Path, data_dir: str, failing_table: str
):
    first_batch, *later_batches = shuffle_into_thirds(
        data_dir, "county_death_revisions"
    )
    write_to_inbox(inbox, first_batch)
    run_available_now(stream_factory().writer())
    write_to_inbox(inbox, *later_batches)
    with inject_table_write_failure(failing_table), expect_injected_failure():
        run_available_now(stream_factory().writer())
    run_available_now(stream_factory().writer())
    return stream_factory().read()


def test_each_delivered_file_is_ingested_exactly_once(
    spark, awkward_data, inbox, store
):
    files = read_rows(awkward_data, "csv_files")
    for new_files in (files[::2], files[1::2], []):
        for file in new_files:
            (inbox / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
            (inbox / file["file_path"]).write_bytes(file["file_text"].encode())
        stream = build_deaths_ingest_stream(
            read_delivery_stream(spark, str(inbox), max_files_per_batch=6), store
        )
        run_available_now(stream.writer())
    assert_same_rows(stream.read(), expected_deaths(awkward_data))


def test_rates_are_appended_exactly_once_after_batch_failure(
    spark, awkward_data, inbox, store
):
    deaths_df = read_parquet_stream(
        spark, str(inbox), COUNTY_DEATHS_SCHEMA, max_files_per_batch=1
    )
    unemployment_df = read_source(spark, awkward_data, "county_unemployment")
    stream = build_county_rates_stream(deaths_df, unemployment_df, store)
    first_batch, *later_batches = shuffle_into_thirds(awkward_data, "county_deaths")
    write_to_inbox(inbox, first_batch)
    run_available_now(stream.writer())
    write_to_inbox(inbox, *later_batches)
    with expect_injected_failure():
        run_available_now(
            build_county_rates_stream(
                with_injected_failure(deaths_df, "population"), unemployment_df, store
            ).writer()
        )
    run_available_now(stream.writer())
    assert_same_rows(
        stream.read(), run_sql_equivalent("county_suicide_rates", awkward_data)
    )


@pytest.mark.parametrize(
    ("stream", "twin", "failing_table"),
    [
        (latest_revisions_stream, "latest_revisions", "latest_revisions"),
        (revision_activity_stream, "revision_activity", "revision_activity"),
    ],
)
def test_summaries_have_no_loss_or_duplicates_after_batch_failure(
    awkward_data, feed, inbox, store, stream, twin, failing_table
):
    stored_df = run_with_a_failed_batch(
        lambda: stream(feed, store), inbox, awkward_data, failing_table
    )
    assert_same_rows(stored_df, run_sql_equivalent(twin, awkward_data))


def test_record_can_move_between_states_and_stays_withdrawn_after_late_revision(
    spark, feed, inbox, store, tmp_path
):
    record = {
        "county": "Ash",
        "county_code": "1",
        "injury_intent": "Suicide",
        "deaths": "5",
        "population": "100",
    }
    data_dir = write_tables(
        tmp_path / "data",
        {
            "county_deaths": [
                {**record, "state": "Elm", "data_year": year}
                for year in [2007] * 30 + [2008]
            ],
            "county_unemployment": [
                {"state": state, "county": "Ash"} for state in ("Elm", "Fir")
            ],
            "county_boundaries": [{"ogc_fid": 1, "geoid20": "01"}],
        },
    )
    schema = pq.read_schema(f"{data_dir}/county_death_revisions.parquet")
    layers = LiveCountyLayers(
        feed, read_sources(spark, data_dir, *COUNTY_LAYER_SOURCES), store
    )
    run_available_now(layers.writer())
    initial_files = list_data_files(f"{store.root}/live_county_layers")

    for day, change_kind, expected in [
        (2, "set", [("Fir", 2008)]),
        (9, "withdraw", []),
        (5, "set", []),
    ]:
        issued_at = datetime(2014, 1, day)
        revision = {
            "revision_id": day,
            "issued_at": issued_at,
            "received_at": issued_at,
            "change_kind": change_kind,
        }
        write_to_inbox(
            inbox,
            pa.Table.from_pylist(
                [{**record, **revision, "state": "Fir", "data_year": 2008}], schema
            ),
        )
        run_available_now(layers.writer())
        assert_same_rows(
            layers.read().select("state", "year"), [("Elm", 2007)] * 30 + expected
        )
    added_files = list_data_files(f"{store.root}/live_county_layers") - initial_files
    assert {
        year for file in added_files for year in pq.read_table(file)["year"].to_pylist()
    } == {2008}
