"""A small copy of the test tables, injected with every kind of data quality issue that the sources can contain.

All corrupted text and bytes here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import multi_polygon_wkb, polygon_wkb, read_rows, square

_NON_NULL_COLUMNS = {
    "state_unemployment": (),
    "state_population": (),
    "state_deaths": (),
    "county_deaths": ("state",),
    "county_unemployment": ("state",),
    "state_boundaries": ("ogc_fid",),
    "county_boundaries": ("ogc_fid",),
    "geometry_columns": ("grain",),
    "county_death_revisions": ("revision_id", "issued_at", "received_at"),
    "orders": ("o_orderkey",),
    "customer": ("c_custkey",),
}
_TABLES_WITH_UNIQUE_ROWS = {
    "state_boundaries",
    "county_boundaries",
    "orders",
    "customer",
}
_NUMERIC_PREFIXES = (
    "rate_",
    "pop_",
    "annual_",
    "deaths",
    "population",
    "state_fips",
    "county_code",
    "geoid20",
)

_EDGE_CASE_CELLS = [
    "",
    " ",
    "0",
    "-3",
    "+7",
    " 12 ",
    "\t5",
    "5\n",
    "1e1",
    ".5",
    "7.",
    "1e999",
    "NaN",
    "0x1F",
    "5d",
]
_EDGE_CASE_CELLS += [
    "1,2",
    "\u0663",
    "-0.0",
    "9" * 19,
    "5000000000",
    'say "4"',
    "a\r\nb",
    "back\\",
    "\r",
    "#1",
]
_NAME_MUTATIONS = [
    str.upper,
    str.lower,
    " {}".format,
    "{} ".format,
    ",{}".format,
    "{}\u0301x".format,
    '"{}"\n'.format,
]

GEOMETRIES = {
    "missing": [None],
    "unreadable": [
        b"",
        b"\x02" + multi_polygon_wkb([square(0, 0)])[1:],
        multi_polygon_wkb([square(0, 0)])[:-1],
        multi_polygon_wkb([square(0, 0)]) + b"\0",
        bytes.fromhex("0106000000ffffffff"),
        bytes.fromhex("010300000001000000ffffffff"),
        bytes.fromhex("0101000000") + bytes(16),
        bytes.fromhex("010600000001000000") + multi_polygon_wkb([square(0, 0)]),
    ],
    "empty": [multi_polygon_wkb(), polygon_wkb([]), multi_polygon_wkb([[]], [])],
    "bad_ring": [
        multi_polygon_wkb([square(0, 0)[:-1]]),
        multi_polygon_wkb([[(0, 0), (1, 1), (0, 0)]]),
        multi_polygon_wkb([square(500, 0), []]),
    ],
    "out_of_range": [
        multi_polygon_wkb([square(179.5, 0)]),
        polygon_wkb([[(0, 0), (1, float("nan")), (1, 1), (0, 0)]]),
    ],
    "plain_polygon": [polygon_wkb([square(1, 0)], ">")],
    "ok": [
        multi_polygon_wkb([square(-0.0, 0.0)]),
        multi_polygon_wkb([square(-1, -1)], []),
        multi_polygon_wkb([square(-1, -1)], []),
        multi_polygon_wkb(
            [square(2, 0, 4), square(3, 1)], [square(179, 89)], order=">"
        ),
        bytes.fromhex("000000000600000001") + polygon_wkb([square(3, 1)[::-1]]),
    ],
}

CSV_FILES = {
    "deaths/empty.csv": "",
    "deaths/only mark.csv": "\ufeff\r\n\n",
    "deaths/header+only%.csv": "Year,Cause Name,State,Deaths",
    "deaths/no_state.csv": "Year,Cause Name,Deaths\n2007,Suicide,4\nshort\n",
    "deaths/deep/quoted.csv": (
        '\ufeff\n"Deaths",State,Year,Cause Name,Notes\r\n"1,280",o\'brien-SMITH, 2007 ,"a ""b"", c","x\r\n\ny"\r\n\r\n'
        'Deaths,"State",Year,Cause Name,Notes\n"","",,"",\n \n""\n1,2,3,4,5,6\n'
        f'7,Elm,2008,"""","{"long, " * 20000 + 2 * chr(34) * 20000}"'
    ),
    "unemployment/styles.csv": "2006,County,State,2007,pop_2008,Annual 2009,Annual2010,02011\n1,,b,.5,,x,2,3\n",
    "population/no_area.csv": "pop_2007\n5\n",
    "other/types.csv": 'a,b,c,d,,State\n1,1.5,NA,"1,2",,x\n 2 ,2, NaN ,3,,\n,1e999,,4,,y\n',
}


def build_edge_case_tables(data_dir: str) -> dict[str, list[dict]]:
    rng = random.Random(7)
    tables = {
        name: [_corrupt_row(row, name, rng) for row in read_rows(data_dir, name)]
        for name in _NON_NULL_COLUMNS
    }
    # Rows sharing a revision id must be exact duplicates, so deduplicate after corruption and add duplicates below.
    revisions = list(
        {row["revision_id"]: row for row in tables["county_death_revisions"]}.values()
    )
    tables["county_death_revisions"] = revisions
    states = sorted({row["state"] for row in tables["county_deaths"]})
    for row in revisions[::9]:
        row["state"] = rng.choice(states)
        row["received_at"] = row["issued_at"] + timedelta(
            hours=168, microseconds=rng.choice([-1, 0, 1])
        )
    for name, rows in tables.items():
        if name not in _TABLES_WITH_UNIQUE_ROWS:
            rows += rng.choices(rows, k=len(rows) // 5)
    for name in ("state_boundaries", "county_boundaries"):
        geometries = [
            geometry for examples in GEOMETRIES.values() for geometry in examples
        ]
        geometries += [row["geom"] for row in tables[name][:3]] * 2
        row_geometry_pairs = zip(
            rng.choices(tables[name], k=len(geometries)), geometries
        )
        tables[name] += [
            {**row, "ogc_fid": -index, "geom": geom}
            for index, (row, geom) in enumerate(row_geometry_pairs, 1)
        ]
    deaths = tables["county_deaths"]
    deaths += [
        next(
            r
            for r in deaths
            if (r["injury_intent"], r["data_year"]) == ("Suicide", 2009)
        )
    ] * 60
    extracts = [
        {"file_path": path, "file_text": text} for path, text in CSV_FILES.items()
    ]
    return {
        **tables,
        "nation": read_rows(data_dir, "nation"),
        "csv_files": read_rows(data_dir, "csv_files") + extracts,
    }


def _corrupt_row(row: dict, table_name: str, rng: random.Random) -> dict:
    for column, value in row.items():
        if column in _NON_NULL_COLUMNS[table_name] or rng.random() > 0.04:
            continue
        if rng.random() < 0.3:
            row[column] = None
        elif column.startswith(_NUMERIC_PREFIXES):
            row[column] = rng.choice(_EDGE_CASE_CELLS)
        elif isinstance(value, str):
            row[column] = rng.choice([*_NAME_MUTATIONS, lambda _: ""])(value)
    return row
