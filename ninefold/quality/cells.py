"""Profile source columns and find values that cannot be parsed as numbers."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.cells import grouped_number, number, whole_number
from ninefold.jobs import job
from ninefold.operators.panel import union_by_name
from ninefold.sources.store import Store
from ninefold.sources.tables import read_sources

# Maps each table to a regex matching its numeric column names and the parser for those columns.
NUMERIC_COLUMNS: dict[str, tuple[str, Callable[[str], Column]]] = {
    "state_population": (r"state_fips|pop_\d{4}", whole_number),
    "state_deaths": (r"deaths", grouped_number),
    "state_unemployment": (r"rate_\d{4}", number),
    "county_deaths": (r"county_code|deaths|population", whole_number),
    "county_unemployment": (r"annual_\d{4}", number),
    "county_boundaries": (r"geoid20", whole_number),
}

# 2^14 HyperLogLog buckets give the distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def find_invalid_cells(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per non-null numeric cell that fails to parse, with the full row as JSON in ``source_row``."""
    pattern, parse = NUMERIC_COLUMNS[table_name]
    map_entries = ", ".join(
        f"'{column}', {column}"
        for column in df.columns
        if re.fullmatch(pattern, column)
    )
    return (
        df.selectExpr("*", f"explode(map({map_entries})) AS (column_name, cell_text)")
        .filter(F.col("cell_text").isNotNull() & parse("cell_text").isNull())
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "cell_text",
            F.to_json(F.struct(*df.columns)).alias("source_row"),
        )
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, in one scan that shuffles only sketches."""
    # Hash values first because the HLL sketch would skip empty strings.
    profiles_sql = ", ".join(
        f"""named_struct(
            'column_name', '{column}',
            'row_count', count(*),
            'null_count', count(*) - count(`{column}`),
            'distinct_estimate', hll_sketch_estimate(
                hll_sketch_agg(if(`{column}` IS NULL, NULL, xxhash64(`{column}`)), {_SKETCH_BITS})))"""
        for column in df.columns
    )
    profiles_df = df.selectExpr(f"array({profiles_sql}) AS profiles")
    return profiles_df.select(
        F.lit(table_name).alias("table_name"), F.inline("profiles")
    )


@job
def malformed_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each unparseable value in the numeric columns and quarantine the affected rows."""
    invalid_dfs = [
        find_invalid_cells(name, df)
        for name, df in read_sources(spark, data_dir, *NUMERIC_COLUMNS).items()
    ]
    quarantined_df = (
        Store(spark, output).table("malformed_rows").write(union_by_name(invalid_dfs))
    )
    return quarantined_df.groupBy("table_name", "column_name", "cell_text").agg(
        F.count("*").alias("cell_count")
    )


@job
def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the two large death tables to catch bad input data before a run."""
    sources = read_sources(spark, data_dir, "state_deaths", "county_deaths")
    return union_by_name([profile_columns(name, df) for name, df in sources.items()])
