"""Read SQLite files from bytes. Runs on executors and returns attribute values as text, without validating them."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

import pyarrow as pa

from ninefold.sources.sqlite_slices import quoted

CATALOG_COLUMNS = (
    "f_table_name",
    "f_geometry_column",
    "geometry_type",
    "coord_dimension",
    "srid",
    "geometry_format",
)

_CATALOG = "geometry_columns"
_TABLE_INFO_TYPE = pa.struct(
    {"name": pa.string(), "columns": pa.list_(pa.string()), "rows": pa.int64()}
)
_CATALOG_ENTRY_TYPE = pa.struct(dict.fromkeys(CATALOG_COLUMNS, pa.string()))
CONTENTS_TYPE = pa.struct(
    {"tables": pa.list_(_TABLE_INFO_TYPE), "entries": pa.list_(_CATALOG_ENTRY_TYPE)}
)

_BATCH_ROWS = 1000


def describe(files: pa.Array) -> pa.Array:
    """Return each file's metadata as `CONTENTS_TYPE`: null if corrupt, with null ``entries`` if it has no catalog."""
    return pa.array(
        [_read_contents(file.as_py() or b"") for file in files], CONTENTS_TYPE
    )


def read_layers(
    files: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Expand each ``file_path, content, layers`` row into rows of ``file_path, layer, srid, geom`` plus attributes."""
    for file in (
        batch.slice(i, 1).to_pylist()[0] for batch in files for i in range(len(batch))
    ):
        if not file["layers"]:
            continue
        with _open_database(file["content"]) as conn:
            for layer in file["layers"]:
                table, geom_col = layer["layer"], quoted(layer["geometry_column"])
                cursor = conn.execute(
                    f"""SELECT ?, ?, ?, iif(typeof({geom_col}) = 'blob' AND length({geom_col}), {geom_col}, NULL),
                        {_build_text_select(conn, table, schema.names[4:])} FROM {quoted(table)}""",
                    (file["file_path"], table, layer["srid"]),
                )
                while rows := cursor.fetchmany(_BATCH_ROWS):
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


@contextmanager
def _open_database(content: bytes) -> Iterator[sqlite3.Connection]:
    with closing(sqlite3.connect(":memory:")) as conn:
        # Reset the two header bytes that can enable WAL mode, which in-memory databases do not support.
        conn.deserialize(content[:18] + b"\1\1" + content[20:])
        conn.text_factory = lambda raw: raw.decode(errors="replace")
        yield conn


def _read_contents(content: bytes) -> tuple[list, list | None] | None:
    try:
        with _open_database(content) as conn:
            if conn.execute("PRAGMA quick_check(1)").fetchone() != ("ok",):
                return None
            tables, entries = [], None
            tables_query = "SELECT name FROM sqlite_master WHERE type = 'table' AND rootpage AND name NOT GLOB 'sqlite_*'"
            for (name,) in conn.execute(tables_query).fetchall():
                if name.lower() == _CATALOG:
                    select_list = _build_text_select(conn, name, CATALOG_COLUMNS)
                    entries = conn.execute(
                        f"SELECT {select_list} FROM {_CATALOG}"
                    ).fetchall()
                else:
                    (row_count,) = conn.execute(
                        f"SELECT count(*) FROM {quoted(name)}"
                    ).fetchone()
                    tables.append((name, _columns(conn, name), row_count))
            return tables, entries
    except sqlite3.DatabaseError:
        return None


def _columns(conn: sqlite3.Connection, table: str) -> list[str]:
    return [
        name
        for (name,) in conn.execute("SELECT name FROM pragma_table_info(?)", (table,))
    ]


def _build_text_select(
    conn: sqlite3.Connection, table: str, columns: Sequence[str]
) -> str:
    """Build a SELECT list casting ``columns`` to text. Missing columns are NULL; integral REALs drop the ``.0``."""
    existing_cols = {name.lower(): quoted(name) for name in _columns(conn, table)}
    cast_template = "CAST(iif(typeof({0}) = 'real' AND {0} = CAST({0} AS INTEGER), CAST({0} AS INTEGER), {0}) AS TEXT)"
    return ", ".join(
        cast_template.format(existing_cols.get(name, "NULL")) for name in columns
    )
