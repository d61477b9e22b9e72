"""Tests for the CSV ingestion jobs, using the standard library's CSV reader as a reference."""

from __future__ import annotations

import re

from ninefold.ingest.deliveries import read_delivery
from ninefold.ingest.extracts import (
    csv_infer_schemas,
    csv_rejects,
    csv_wide_to_long,
    load_deaths,
)
from tests.plain_csv import (
    AREA_HEADERS,
    DEATH_HEADERS,
    decimal,
    expected_deaths,
    filter_valid_records,
    parse_csv_files,
    whole,
)
from tests.support import assert_same_rows, read_rows


def test_load_deaths_from_directory_overwrites_existing_table(
    spark, data_dir, store, tmp_path
):
    delivery_dir = tmp_path / "new delivery"
    for file in read_rows(data_dir, "csv_files"):
        (delivery_dir / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / file["file_path"]).write_bytes(file["file_text"].encode())
    delivery = read_delivery(spark, str(delivery_dir))
    load_deaths(delivery, store)
    assert_same_rows(load_deaths(delivery, store), expected_deaths(data_dir))


def test_wide_files_are_unpivoted_to_one_row_per_area_and_year(spark, data_dir):
    expected = []
    for path, header, records in parse_csv_files(data_dir):
        area_indices = [i for i, name in enumerate(header) if name in AREA_HEADERS]
        year_by_index = {
            i: int(name[-4:])
            for i, name in enumerate(header)
            if re.fullmatch(r"(pop_|Annual )?\d{4}", name)
        }
        if area_indices and path.startswith(("unemployment/", "population/")):
            expected += [
                (path, fields[area_indices[0]] or None, year, decimal(fields[i]))
                for fields in filter_valid_records(header, records)
                for i, year in year_by_index.items()
                if 2007 <= year <= 2011
            ]
    assert_same_rows(csv_wide_to_long(spark, data_dir), expected)


def test_types_are_inferred_from_all_cells(spark, data_dir):
    expected = []
    for path, header, records in parse_csv_files(data_dir):
        for i, name in enumerate(header):
            cells = [fields[i] for fields in filter_valid_records(header, records)]
            values = [
                cell for cell in cells if cell.strip(" ") not in ("", "NA", "NaN")
            ]
            matching_types = [
                dtype
                for dtype, parse in (("bigint", whole), ("double", decimal))
                if None not in map(parse, values)
            ]
            dtype = matching_types[0] if matching_types and values else "string"
            expected.append(
                (path, i + 1, name, dtype, len(values), len(cells) - len(values))
            )
    assert_same_rows(csv_infer_schemas(spark, data_dir), expected)


def test_all_records_are_counted_and_rejects_are_quarantined(spark, data_dir, store):
    counts, quarantined = [], []
    for path, header, records in parse_csv_files(data_dir):
        has_required_columns = (
            set(DEATH_HEADERS) <= set(header)
            if path.startswith("deaths/")
            else AREA_HEADERS & set(header)
        )
        file_status = (
            "empty"
            if not header
            else "ok" if has_required_columns else "missing_column"
        )
        record_statuses = [_classify_record(header, fields) for fields in records]
        counts.append(
            (
                path,
                file_status,
                *map(
                    record_statuses.count,
                    ["good", "repeated_header", "short_record", "long_record"],
                ),
            )
        )
        reasons = [
            file_status if record_status == "good" else record_status
            for record_status in record_statuses
        ]
        quarantined += [
            (path, record_number, reason)
            for record_number, reason in enumerate(reasons, 1)
            if reason != "ok"
        ]
    assert_same_rows(csv_rejects(spark, data_dir, store.root), counts)
    assert_same_rows(
        store.table("rejected_records").read().drop("record_text"), quarantined
    )


def _classify_record(header: list[str], fields: list[str]) -> str:
    if len(fields) != len(header):
        return "short_record" if len(fields) < len(header) else "long_record"
    return "repeated_header" if fields == header else "good"
