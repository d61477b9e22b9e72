"""Expected results for the CSV jobs, computed with the standard library's CSV reader."""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Iterator

from tests.support import read_rows

csv.field_size_limit(10**8)

DEATH_HEADERS = ["Year", "Cause Name", "State", "Deaths"]
AREA_HEADERS = {"State", "state_name", "County"}


def whole(text: str) -> int | None:
    return int(text) if re.fullmatch(r" *[+-]?[0-9]{1,18} *", text) else None


def decimal(text: str) -> float | None:
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def parse_csv_files(data_dir: str) -> Iterator[tuple[str, list[str], list[list[str]]]]:
    """Yield each file's path, header and data records. An empty file has an empty header."""
    for file in read_rows(data_dir, "csv_files"):
        text = file["file_text"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        header, *records = [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ] or [[]]
        yield file["file_path"], header, records


def filter_valid_records(
    header: list[str], records: list[list[str]]
) -> list[list[str]]:
    return [
        fields for fields in records if len(fields) == len(header) and fields != header
    ]


def expected_deaths(data_dir: str) -> list[tuple]:
    rows = []
    for path, header, records in parse_csv_files(data_dir):
        if path.startswith("deaths/") and set(DEATH_HEADERS) <= set(header):
            for fields in filter_valid_records(header, records):
                year, cause, state, deaths = (
                    fields[header.index(name)] for name in DEATH_HEADERS
                )
                rows.append(
                    (
                        path,
                        whole(year),
                        cause or None,
                        state.title() or None,
                        whole(deaths.replace(",", "")),
                    )
                )
    return rows


def find_first_error(text: str) -> tuple[str, int | None, int]:
    """Return a file's status, the line number of its first malformed record, and the count of data records before it."""
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="\n"),
        strict=True,
    )
    field_counts, line_number = [], 1
    try:
        for fields in reader:
            if fields and field_counts and len(fields) != field_counts[0]:
                return (
                    "short_record" if len(fields) < field_counts[0] else "long_record",
                    line_number,
                    len(field_counts) - 1,
                )
            field_counts += [len(fields)] if fields else []
            line_number = reader.line_num + 1
    except csv.Error:
        return "broken_quote", line_number, max(len(field_counts) - 1, 0)
    return "ok", None, max(len(field_counts) - 1, 0)
