"""Column expressions on single values. The malformed cells and odd names here are made up for the tests."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Callable, Sequence

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column
from pyspark.sql import functions as F

from ninefold.functions.cells import (
    grouped_number,
    number,
    truncate_area_code,
    whole_number,
)
from ninefold.functions.classes import class_label, fill_color
from ninefold.functions.csv_text import split_fields, split_records
from ninefold.functions.measures import histogram_bin, percent
from ninefold.functions.names import before_comma, title_case
from ninefold.plans.states import (
    state_population_by_year,
    state_suicides_by_year,
    state_unemployment_by_year,
)
from ninefold.study import Study
from tests.plain_csv import decimal, whole
from tests.support import write_tables


@pytest.fixture
def evaluate(spark):
    def run(
        function: Callable[[str], Column], values: Sequence, data_type: str = "string"
    ) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(function("value")).collect()]

    return run


def generate_random_texts(tokens: Sequence[str], count: int = 3000) -> list[str]:
    rng = random.Random(11)
    return ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(count)]


def test_only_numeric_literals_are_parsed(evaluate):
    cells = generate_random_texts(
        [
            *"0019+-.eE ,\t\ndx%",
            "999999999",
            "NaN",
            "Infinity",
            "\N{ARABIC-INDIC DIGIT THREE}",
        ]
    )
    assert evaluate(whole_number, cells) == [whole(cell) for cell in cells]
    assert evaluate(grouped_number, cells) == [
        whole(cell.replace(",", "")) for cell in cells
    ]
    assert evaluate(number, cells) == [decimal(cell) for cell in cells]


@pytest.mark.parametrize("read", [whole_number, grouped_number, number])
def test_strict_parsing_allows_nulls_and_reports_malformed_value(evaluate, read):
    assert evaluate(lambda cell: read(cell, strict=True), [" 12 ", None]) == [12, None]
    with pytest.raises(SparkRuntimeException, match=r"found '1\+1'"):
        evaluate(lambda cell: read(cell, strict=True), ["12", "1+1"])


@pytest.mark.parametrize(
    "job",
    [state_population_by_year, state_suicides_by_year, state_unemployment_by_year],
)
def test_strict_study_raises_on_malformed_numbers(spark, awkward_data, job):
    with pytest.raises(SparkRuntimeException, match="malformed cell"):
        job(spark, awkward_data, Study(strict=True))


def test_strict_study_does_not_validate_filtered_out_rows(spark, tmp_path):
    records = [
        (2007, "Suicide", "1,280"),
        (2006, "Suicide", "Suppressed"),
        (2007, "Stroke", "Suppressed"),
    ]
    rows = [
        {"state": "ELM", "data_year": year, "cause_name": cause, "deaths": deaths}
        for year, cause, deaths in records
    ]
    result_df = state_suicides_by_year(
        spark, write_tables(tmp_path, {"state_deaths": rows}), Study(strict=True)
    )
    assert result_df.collect() == [(2007, "Elm", 1280)]


def test_title_case_matches_python_str_title(evaluate):
    names = generate_random_texts(
        [*"aZéÖжЖ '-_.1\t\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}", "mc", "OF"]
    )
    names.append("\N{ADLAM SMALL LETTER ALIF}" * 2)
    assert evaluate(title_case, [*names, None]) == [
        *(name.title() for name in names),
        None,
    ]


def test_name_is_truncated_at_first_comma(evaluate):
    assert evaluate(before_comma, ["Ash , ZZ, US", "Ash", ", ZZ", None]) == [
        "Ash ",
        "Ash",
        "",
        None,
    ]


def test_area_codes_are_truncated_towards_zero(evaluate):
    codes = [41000, 41750, -41750, 10**18 - 1, None]
    assert evaluate(lambda code: truncate_area_code(F.col(code)), codes, "bigint") == [
        41,
        41,
        -41,
        10**15 - 1,
        None,
    ]


def test_percent_divides_before_scaling_and_is_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(1, 3), (5, 0), (None, 7)], "part bigint, whole bigint")
    assert df.select(percent("part", "whole")).collect() == [
        (100 * (1 / 3),),
        (None,),
        (None,),
    ]
    assert 100 * (1 / 3) != 100 / 3


def test_histogram_bins_preserve_value_order(evaluate):
    rng = random.Random(2)
    values = sorted(
        rng.uniform(-1, 1) * 10.0 ** rng.choice([-320, -12, 0, 0, 300])
        for _ in range(5000)
    )
    bins = evaluate(lambda value: histogram_bin(value, width=0.001), values, "double")
    assert bins == sorted(bins) and len(set(bins)) > 1000


def test_class_label_requires_both_tiles_and_fill_color_requires_known_class(evaluate):
    assert evaluate(
        lambda tile: class_label(F.lit(2), F.col(tile)), [3, None], "int"
    ) == ["2.3", None]
    assert evaluate(fill_color, ["1.1", "3.1", "4.1", None]) == [
        "#fffdf0",
        "#e6d201",
        None,
        None,
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_splitting_round_trips_written_fields(evaluate, line_end):
    cells = generate_random_texts(
        ['"', ",", "\n", "\r\n", " ", "\\", "a", "é"], count=900
    )
    records = [cells[start : start + 3] for start in range(0, len(cells), 3)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    assert evaluate(
        lambda column: F.transform(split_records(column), split_fields),
        [buffer.getvalue()],
    ) == [records]


def test_study_slugifies_cause_and_rejects_reversed_or_ambiguous_years():
    assert Study(cause="Alzheimer's disease").cause_slug == "alzheimer_s_disease"
    for years in [(2011, 2007), (1900, 2000)]:
        with pytest.raises(ValueError):
            Study(*years)
