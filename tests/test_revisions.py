"""Test that merging revisions gives the same stored rows regardless of order, batching or interruptions."""

from __future__ import annotations

import pytest

from ninefold.plans import counties
from ninefold.plans.revisions import RevisedDeaths, get_accepted_revisions
from ninefold.sources.tables import read_source
from tests.support import (
    assert_same_rows,
    inject_table_write_failure,
    expect_injected_failure,
    run_sql_equivalent,
)


@pytest.fixture
def feed(spark, awkward_data):
    return read_source(spark, awkward_data, "county_death_revisions")


@pytest.fixture
def deaths(spark, awkward_data, store) -> RevisedDeaths:
    revised_deaths = RevisedDeaths(store)
    revised_deaths.load(counties.read_staged_deaths(spark, awkward_data))
    return revised_deaths


def test_out_of_order_and_replayed_batches_do_not_overwrite_newer_revisions(
    deaths, feed, awkward_data
):
    for month_range in ("9 AND 12", "1 AND 4", "3 AND 10"):
        merged_df = deaths.merge(feed.filter(f"month(issued_at) BETWEEN {month_range}"))
    assert_same_rows(
        merged_df, run_sql_equivalent("merge_county_revisions", awkward_data)
    )


@pytest.mark.parametrize("table", ["revision_quarantine", "county_deaths_merged"])
def test_failed_merge_can_be_retried(deaths, feed, awkward_data, table):
    deaths.merge(feed.filter("month(issued_at) > 6"))
    with inject_table_write_failure(table), expect_injected_failure():
        deaths.merge(feed.filter("month(issued_at) <= 6"))
    merged_df = deaths.merge(feed.filter("month(issued_at) <= 6"))
    assert_same_rows(
        merged_df, run_sql_equivalent("merge_county_revisions", awkward_data)
    )


def test_reloading_base_rows_preserves_revisions(spark, deaths, feed, awkward_data):
    deaths.merge(feed)
    deaths.load(counties.read_staged_deaths(spark, awkward_data))
    assert_same_rows(
        deaths.merge(feed.limit(0)),
        run_sql_equivalent("merge_county_revisions", awkward_data),
    )


def test_every_revision_is_either_applied_or_quarantined(deaths, feed):
    deaths.merge(feed)
    quarantined_df = deaths.quarantined()
    assert_same_rows(
        quarantined_df.select("reason").distinct(),
        [("incomplete_key",), ("unknown_change_kind",)],
    )
    rejected_df = feed.join(
        get_accepted_revisions(feed), "revision_id", "left_anti"
    ).distinct()
    assert_same_rows(quarantined_df.drop("reason"), rejected_df)
