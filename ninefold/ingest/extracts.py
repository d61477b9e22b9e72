"""Load, unpivot, profile and audit delivered source extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.cells import grouped_number, number, whole_number
from ninefold.functions.names import title_case
from ninefold.ingest.deliveries import (
    VALID,
    HEADER,
    LONG_RECORD,
    REPEATED_HEADER,
    SHORT_RECORD,
    explode_records,
    good_records,
    parse_files,
)
from ninefold.jobs import job
from ninefold.sources.store import Store
from ninefold.sources.tables import read_source
from ninefold.study import DEFAULT_STUDY, Study

DEATHS_FOLDER = "deaths/"
WIDE_FOLDERS = ("unemployment/", "population/")

# Required headers for deaths files, accepted area headers, and the three supported year header formats.
DEATH_HEADERS = ("Year", "Cause Name", "State", "Deaths")
AREA_HEADERS = ("State", "state_name", "County")
YEAR_HEADER_PATTERN = r"\A(?:pop_|Annual )?([0-9]{4})\z"

# Placeholders that publishers use for missing values.
MISSING_MARKERS = ("", "NA", "NaN")


def _field_at(position: Column | str) -> Column:
    """Return the record's field at a zero-based position, or null if it is empty."""
    return F.nullif(F.get("fields", position), F.lit(""))


def _has_death_headers() -> Column:
    return F.size(F.array_except(F.lit(list(DEATH_HEADERS)), "header")) == 0


def parse_death_rows(delivery: DataFrame) -> DataFrame:
    """Parse a delivery's deaths files into cleaned rows, skipping files that lack a required header."""
    header_positions = [
        (F.array_position("header", name) - 1).cast("int").alias(name)
        for name in DEATH_HEADERS
    ]
    parsed_files = parse_files(
        delivery.filter(F.col("file_path").startswith(DEATHS_FOLDER))
    )
    with_positions = parsed_files.select(
        "*",
        F.inline(F.when(_has_death_headers(), F.array(F.struct(*header_positions)))),
    )
    return good_records(with_positions).select(
        "file_path",
        whole_number(_field_at("Year")).alias("year"),
        _field_at("Cause Name").alias("cause_name"),
        title_case(_field_at("State")).alias("state"),
        grouped_number(_field_at("Deaths")).alias("deaths"),
    )


def load_deaths(delivery: DataFrame, store: Store) -> DataFrame:
    """Overwrite the ``delivered_deaths`` table with the output of `parse_death_rows` and read it back."""
    return store.table("delivered_deaths").write(parse_death_rows(delivery))


def unpivot_wide_files(delivery: DataFrame, study: Study) -> DataFrame:
    """Unpivot wide files to ``file_path, area, year, figure``, one row per record and study-year column."""

    def parse_year_header(name: Column, position: Column) -> Column:
        year = F.regexp_extract(name, YEAR_HEADER_PATTERN, 1).try_cast("int")
        return F.struct(year.alias("year"), position.alias("position"))

    columns = F.transform("header", parse_year_header)
    year_columns = F.filter(
        columns, lambda column: column.year.between(study.first_year, study.last_year)
    )
    first_area_position = F.array_position(
        F.transform("header", lambda name: name.isin(*AREA_HEADERS)), True
    )
    layout = F.struct(
        (first_area_position - 1).cast("int").alias("area_position"),
        year_columns.alias("year_columns"),
    )
    with_positions = parse_files(delivery).select(
        "*", F.inline(F.when(first_area_position > 0, F.array(layout)))
    )
    cells = good_records(with_positions).select(
        "file_path", "fields", "area_position", F.inline("year_columns")
    )
    return cells.select(
        "file_path",
        _field_at("area_position").alias("area"),
        "year",
        number(F.get("fields", "position")).alias("figure"),
    )


def infer_schemas(delivery: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values in each column of each file."""
    # Include the header record, without counting it, so that header-only files still appear in the output.
    included_fields = F.when(F.col("verdict").isin(HEADER, VALID), F.col("fields"))
    cells = explode_records(parse_files(delivery)).select(
        "file_path",
        "header",
        "verdict",
        F.posexplode(included_fields).alias("position", "cell"),
    )
    is_data = F.col("verdict") == VALID
    is_missing = F.trim("cell").isin(*MISSING_MARKERS)
    counts = cells.groupBy(
        "file_path",
        (F.col("position") + 1).alias("column_position"),
        F.get("header", "position").alias("column_name"),
    ).agg(
        F.count_if(is_data & ~is_missing).alias("value_count"),
        F.count_if(is_data & is_missing).alias("missing_count"),
        F.count(F.when(is_data, whole_number("cell"))).alias("whole_numbers"),
        F.count(F.when(is_data, number("cell"))).alias("numbers"),
    )
    return counts.selectExpr(
        "file_path",
        "column_position",
        "column_name",
        """CASE value_count
            WHEN 0 THEN 'string' WHEN whole_numbers THEN 'bigint' WHEN numbers THEN 'double' ELSE 'string'
        END AS inferred_type""",
        "value_count",
        "missing_count",
    )


def audit_records(delivery: DataFrame) -> DataFrame:
    """Return `explode_records` output with a ``file_status`` of ``empty``, ``missing_column`` or ``ok``."""
    has_area_header = F.arrays_overlap("header", F.lit(list(AREA_HEADERS)))
    has_required_headers = F.when(
        F.col("file_path").startswith(DEATHS_FOLDER), _has_death_headers()
    ).otherwise(has_area_header)
    status = (
        F.when(F.isnull("header"), "empty")
        .when(has_required_headers, "ok")
        .otherwise("missing_column")
    )
    return explode_records(parse_files(delivery).withColumn("file_status", status))


def rejected_records(audited_records: DataFrame) -> DataFrame:
    """Return the rejected records with a ``reason``: the record-level error if any, otherwise the file status."""
    is_malformed = F.col("verdict").isin(REPEATED_HEADER, SHORT_RECORD, LONG_RECORD)
    is_in_invalid_file = (F.col("verdict") == VALID) & (F.col("file_status") != "ok")
    reasons = F.when(is_malformed, F.array("verdict")).when(
        is_in_invalid_file, F.array("file_status")
    )
    return audited_records.select(
        "file_path", "record_number", "record_text", F.explode(reasons).alias("reason")
    )


@job
def csv_wide_to_long(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Unpivot delivered unemployment and population files to rows by area and year, for any supported header format."""
    is_wide = F.col("file_path").rlike(rf"\A(?:{'|'.join(WIDE_FOLDERS)})")
    return unpivot_wide_files(
        read_source(spark, data_dir, "csv_files").filter(is_wide), study
    )


@job
def csv_infer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file: column names, types, and counts of present and missing values."""
    return infer_schemas(read_source(spark, data_dir, "csv_files"))


@job
def csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the valid and rejected records in each delivered file, and quarantine the rejected ones."""
    audited_records = audit_records(read_source(spark, data_dir, "csv_files"))
    Store(spark, output).table("rejected_records").write(
        rejected_records(audited_records)
    )
    status_by_alias = {
        "good_records": VALID,
        "repeated_headers": REPEATED_HEADER,
        "short_records": SHORT_RECORD,
        "long_records": LONG_RECORD,
    }
    return audited_records.groupBy("file_path", "file_status").agg(
        *(
            F.count_if(F.col("verdict") == status).alias(alias)
            for alias, status in status_by_alias.items()
        )
    )
