"""Corpus fixtures: the standard source tables and a small set of edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ninefold.sources.tables import read_source
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def docs(spark, medium_data) -> DataFrame:
    return read_source(spark, medium_data, "documents")


@pytest.fixture(scope="session")
def labels(spark, medium_data) -> DataFrame:
    return read_source(spark, medium_data, "labels")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """`EDGE_CASE_ROWS`, with extra columns whose names collide with those the operators use."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("mine"))
    )


@pytest.fixture(scope="session")
def no_docs(spark, empty_data) -> DataFrame:
    return read_source(spark, empty_data, "documents")
