"""Tests for the data quality checks that have no SQL equivalent, and for the quarantine tables of the other checks."""

from __future__ import annotations

import json
import random

import pyarrow.parquet as pq
import pytest

from ninefold.operators.spelling import suggest_spellings
from ninefold.quality.cells import approx_source_profile, malformed_cells
from ninefold.quality.identities import county_name_suggestions
from ninefold.quality.joins import county_join_losses
from tests.support import assert_same_rows, group_rows, read_rows, sql_equivalent_rows


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(previous[j] + (char_a != char_b), previous[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def brute_force_nearest(
    name: str, known_names: list[str]
) -> tuple[str | None, int | None]:
    text = name.lower().strip(" ")
    normalized = [(other.lower().strip(" "), other) for other in known_names]
    candidates = [
        (edit_distance(text, a), other)
        for a, other in normalized
        if abs(len(a) - len(text)) <= 2
    ]
    distance, suggestion = min(candidates, default=(3, None))
    return (suggestion, distance) if distance <= 2 else (None, None)


def test_name_suggestions_match_brute_force_search(spark, data_dir):
    named_rows = [
        row
        for row in read_rows(data_dir, "county_unemployment")
        if row["county"] is not None
    ]
    known_names = {
        state: [row["county"] for row in rows]
        for (state,), rows in group_rows(named_rows, "state").items()
    }
    unmatched = {
        (row["state"], row["county"])
        for row in sql_equivalent_rows("county_deaths_staging", data_dir)
        if row["injury_intent"] == "Suicide" and row["year"] in range(2007, 2012)
        if row["county"] not in [None, *known_names.get(row["state"], [])]
    }
    expected = [
        (state, county, *brute_force_nearest(county, known_names.get(state, [])))
        for state, county in unmatched
    ]
    assert_same_rows(county_name_suggestions(spark, data_dir), expected)


def test_suggest_spellings_handles_edits_at_any_length_and_position(spark):
    rng = random.Random(3)
    alphabet = "abé\N{GOTHIC LETTER AHSA}"
    known_names, names = [], []
    for group, length in enumerate(
        [*range(12)] * 60 + [*range(77, 85), 120, 121, 300] * 6
    ):
        chars = rng.choices(alphabet, k=length)
        known_names.append((group, "".join(chars)))
        for _ in range(rng.choice([1, 2, 2, 2, 3])):
            pos = rng.choice(
                [0, len(chars), rng.randint(0, len(chars)), rng.randint(0, len(chars))]
            )
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        names.append((group, "".join(chars)))
    dfs = (
        spark.createDataFrame(rows, "id int, name string")
        for rows in (names, known_names)
    )
    expected = [
        (group, name, *brute_force_nearest(name, [known_names[group][1]]))
        for group, name in names
    ]
    assert_same_rows(suggest_spellings(*dfs, "name", by=["id"]), expected)


def test_profile_has_exact_row_and_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    profile = approx_source_profile(spark, data_dir).collect()
    assert len(profile) == 14
    for table, column_name, row_count, null_count, distinct_count in profile:
        column = pq.read_table(f"{data_dir}/{table}.parquet")[column_name]
        assert (row_count, null_count) == (len(column), column.null_count)
        assert distinct_count == pytest.approx(
            len(column.drop_null().unique()), rel=0.03
        )


def test_malformed_cells_are_quarantined_with_full_source_row(
    spark, awkward_data, store
):
    summary = malformed_cells(spark, awkward_data, store.root).collect()
    quarantined = store.table("malformed_rows").read().collect()
    assert len(quarantined) == sum(row.cell_count for row in summary)
    assert all(
        json.loads(row.source_row)[row.column_name] == row.cell_text
        for row in quarantined
    )


def test_unmatched_county_rows_are_stored_with_join_name(spark, awkward_data, store):
    losses = county_join_losses(spark, awkward_data, output=store.root).collect()
    expected = [
        (join, sum(row[f"no_{join}_rows"] for row in losses))
        for join in ("unemployment", "boundary")
    ]
    assert_same_rows(
        store.table("lost_county_rows").read().groupBy("lost_at").count(), expected
    )
