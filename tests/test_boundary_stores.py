"""Tests for delivered SQLite files: layer audit statuses, feature loading and boundary change detection."""

from __future__ import annotations

import sqlite3
from collections import Counter
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from ninefold.ingest.boundary_stores import (
    audit_boundary_stores,
    compare_boundaries,
    load_boundary_stores,
)
from ninefold.runtime import create_small_df
from ninefold.sources.layouts import BOUNDARY_SOURCES
from ninefold.sources.tables import read_source
from tests.support import assert_same_rows, write_tables

CATALOG_DDL = """CREATE TABLE geometry_columns
    (f_table_name, f_geometry_column, geometry_type, coord_dimension, srid, geometry_format);"""

COUNTIES_SQL = f"""{CATALOG_DDL}
    INSERT INTO geometry_columns VALUES
        ('ST. ÉLM''S', 'WKB shape', 6, 2, 4269, 'WKB'), ('st. élm''s', 'wkb shape', 6, 2, NULL, 'WKB'),
        ('st. élm''s', 'gone', 6, 2, 4326, 'WKB'), ('seats', 'geom', 1, 2, 4326, 'WKB'),
        ('sketches', 'geom', 6, 2, NULL, 'WKT'), ('bare', 'geom', 6, 2, NULL, 'WKB'),
        ('lost', 'geom', 6, 2, NULL, 'WKB'), (NULL, 'geom', 6, 2, NULL, 'WKB');
    CREATE TABLE "St. Élm's" (ALAND20, geoid20 REAL, "wkb shape", ogc_fid INTEGER PRIMARY KEY, name20);
    INSERT INTO "St. Élm's" VALUES
        (' 12 ', 59990000055, x'01', 1, 'Ash'), ('1,234', 'n/a', 'text', 2, x'4F616BFF'),
        (7.0, NULL, x'', 5, NULL), (1e200, 1.5, NULL, 9, '');
    CREATE TABLE seats (geom); CREATE TABLE sketches (geom); CREATE TABLE bare (name20); CREATE TABLE drafts (geom);
    INSERT INTO seats VALUES (x'02'); INSERT INTO drafts VALUES (x'03');"""


def build_sqlite_file(script: str) -> bytes:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(script)
        return connection.serialize()


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    # These files and their defects are synthetic.
    files = {
        "county/mixed.db": build_sqlite_file(COUNTIES_SQL),
        "county/cut.db": build_sqlite_file(COUNTIES_SQL)[:9000],
        "county/empty.db": b"",
        "state/page.db": b"<html>" * 50,
        "state/blank.db": build_sqlite_file(CATALOG_DDL),
        "state/plain.db": build_sqlite_file("CREATE TABLE outlines (geom)"),
    }
    rows = [{"file_path": path, "content": content} for path, content in files.items()]
    return write_tables(tmp_path_factory.mktemp("delivery"), {"boundary_stores": rows})


def test_audit_reports_one_status_per_file_and_layer(spark, delivery):
    expected = [
        ("county/mixed.db", "St. Élm's", "ok", "wkb shape", 4269, 4),
        ("county/mixed.db", "seats", "not_wkb_polygons", "geom", 4326, 1),
        ("county/mixed.db", "sketches", "not_wkb_polygons", "geom", None, 0),
        ("county/mixed.db", "bare", "absent_column", None, None, 0),
        ("county/mixed.db", "drafts", "unlisted", None, None, 1),
        ("county/mixed.db", "lost", "absent_table", None, None, None),
        ("county/mixed.db", None, "absent_table", None, None, None),
        ("county/cut.db", None, "unreadable_file", None, None, None),
        ("county/empty.db", None, "unreadable_file", None, None, None),
        ("state/page.db", None, "unreadable_file", None, None, None),
        ("state/blank.db", None, "no_layers", None, None, None),
        ("state/plain.db", "outlines", "no_catalog", None, None, 0),
    ]
    assert_same_rows(audit_boundary_stores(spark, delivery), expected)


def test_layer_is_loaded_once_and_invalid_numbers_become_null(spark, delivery):
    loaded_df = load_boundary_stores(spark, delivery).select(
        "ogc_fid", "geom", "geoid20", "name20", "aland20", "awater20"
    )
    expected = [
        (1, b"\1", "59990000055", "Ash", 12, None),
        (2, None, "n/a", "Oak�", None, None),
        (5, None, None, None, 7, None),
        (9, None, "1.5", "", None, None),
    ]
    assert_same_rows(loaded_df, expected)


def test_all_valid_layers_are_loaded_with_source_compatible_schemas(
    spark, medium_data, tmp_path
):
    output = str(tmp_path / "tables")
    loaded_rows = (
        load_boundary_stores(spark, medium_data, output)
        .select("file_path", "layer")
        .collect()
    )
    valid_layers = (
        audit_boundary_stores(spark, medium_data)
        .filter("status = 'ok' AND features > 0")
        .collect()
    )
    assert loaded_rows and Counter(map(tuple, loaded_rows)) == {
        (row.file_path, row.layer): row.features for row in valid_layers
    }
    for name in BOUNDARY_SOURCES:
        assert set(read_source(spark, medium_data, name).dtypes) <= set(
            read_source(spark, output, name).dtypes
        )


def test_areas_are_compared_by_distinct_geometries(spark):
    current = [
        ("Ash", b"a"),
        ("Ash", b"b"),
        ("Elm", b"a"),
        ("Fir", b"c"),
        ("Oak", None),
        (None, b"d"),
    ]
    delivered = [
        ("Ash", b"b"),
        ("Ash", b"a"),
        ("Ash", b"a"),
        ("Elm", b"a"),
        ("Elm", b"e"),
        ("Oak", None),
        ("Yew", b""),
    ]
    dfs = (
        create_small_df(spark, rows, "name string, geom binary")
        for rows in (current, delivered)
    )
    expected = [
        ("Ash", "unchanged", 2, 3),
        ("Elm", "reshaped", 1, 2),
        ("Fir", "removed", 1, 0),
        ("Oak", "unchanged", 1, 1),
        ("Yew", "added", 0, 1),
    ]
    assert_same_rows(compare_boundaries(*dfs, F.col("name")), expected)
