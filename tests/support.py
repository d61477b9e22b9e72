"""Shared test helpers for loading test data, comparing rows and building small inputs."""

from __future__ import annotations

import io
import math
import os
import struct
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.operators.skew import MAX_GROUP_ROWS_SETTING
from ninefold.sources import files
from ninefold.sql_twins import load_sql_equivalents

Rows = DataFrame | pa.Table | Iterable[Sequence]
Ring = Sequence[tuple[float, float]]

# Spark settings that force small inputs to use the query plans intended for large ones.
TINY_TASK_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_INJECTED_FAILURE_MESSAGE = "failure made up for the test"


def get_data_dir(name: str) -> str:
    """Return the directory of a test dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the test tables sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def as_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Doubles may differ by a relative ``tolerance``."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert [(f.name, f.type) for f in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        rows_match = len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
        assert rows_match, f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (i, f"{value + 0.0:.7e}")
        for i, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-6)
    return a == b


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def square(x: float, y: float, size: float = 1.0) -> Ring:
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def polygon_wkb(rings: Sequence[Ring], order: str = "<") -> bytes:
    wkb = struct.pack(f"{order}BII", order == "<", 3, len(rings))
    for ring in rings:
        wkb += struct.pack(
            f"{order}I{2 * len(ring)}d",
            len(ring),
            *(value for point in ring for value in point),
        )
    return wkb


def multi_polygon_wkb(*polygons: Sequence[Ring], order: str = "<") -> bytes:
    header = struct.pack(f"{order}BII", order == "<", 6, len(polygons))
    return header + b"".join(polygon_wkb(rings, order) for rings in polygons)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write a dataset in which the named tables contain the given rows and all other tables are empty.

    Each table uses the schema of the test table with the same name. Columns omitted from a row are null.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for template_path in Path(get_data_dir("sf0.001")).glob("*.parquet"):
        table = pa.Table.from_pylist(
            list(tables.get(template_path.stem, ())), pq.read_schema(template_path)
        )
        pq.write_table(table, data_dir / template_path.name)
    return str(data_dir)


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the data files in a directory."""
    return set(Path(directory).rglob("part-*"))


def run_sql_equivalent(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL equivalent and return the result."""
    return run_sql(load_sql_equivalents()[job_name], data_dir)


def sql_equivalent_rows(job_name: str, data_dir: str) -> list[dict]:
    return run_sql_equivalent(job_name, data_dir).to_pylist()


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return dict(groups)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output, including the details of every operator."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_injected_failure(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` modified so that a task fails when it evaluates a non-null value of ``column``."""
    return df.withColumn(
        column,
        F.when(F.isnotnull(column), F.raise_error(_INJECTED_FAILURE_MESSAGE)).otherwise(
            F.col(column)
        ),
    )


def inject_table_write_failure(table_name: str) -> AbstractContextManager:
    """Make writes to ``table_name`` inside the block fail after changing its files but before committing."""
    write_text = files.write_text

    def write_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if (
            path.endswith(f"/_schemas/{table_name}")
            or f"/{table_name}/_versions/" in path
        ) and text.startswith("{"):
            raise OSError(_INJECTED_FAILURE_MESSAGE)
        write_text(spark, path, text)

    return patch.object(files, "write_text", write_or_fail)


def expect_injected_failure() -> AbstractContextManager:
    """Expect the error from `with_injected_failure` or `inject_table_write_failure`, however Spark wraps it."""
    return pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
