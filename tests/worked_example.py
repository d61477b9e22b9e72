"""Synthetic study data in the raw source file formats, small enough to verify results by hand."""

from __future__ import annotations

import sqlite3
from collections.abc import Mapping, Sequence
from contextlib import closing
from pathlib import Path

from ninefold.sources.layouts import COUNTY_ATTRIBUTES
from ninefold.study import Study
from tests.support import multi_polygon_wkb, square

STUDY = Study(2007, 2009)
COUNTY_STATE = "Alder"

CSV_TEXTS = {
    "state_population": """\
state_name,state_FIPS,pop_2006,pop_2007,pop_2008,pop_2009
Alder,1000,990000,1000000,1000000,1000000
Birch,2000,1990000,2000000,2000000,2000000
Cedar Point,4000,490000,500000,500000,500000
Dogwood,5000,7900000,8000000,8000000,8000000
Elm,6000,390000,400000,400000,400000
Fir,8000,0,0,1000000,1000000
Isle of Yew,11000,590000,600000,600000,600000
""",
    "state_deaths": """\
Year,Cause Name,State,Deaths,Note
2006,Suicide,ALDER,90,out of range
2007,Stroke,ALDER,999,other cause
2007,Suicide,ALDER,100,
2007,Suicide,birch,200,
2007,Suicide,cedar point,100,
2007,Suicide,Dogwood,"1,200",
2007,Suicide,Elm,40,
2007,Suicide,Fir,10,
2007,Suicide,Isle of Yew,60,lost to title-casing
2008,Suicide,ALDER,120,
2008,Suicide,birch,180,
2008,Suicide,cedar point,125,
2008,Suicide,Dogwood,"1,280",
2008,Suicide,Fir,50,
2009,Suicide,ALDER,110,
2009,Suicide,Elm,24,no 2008 row
""",
    "state_unemployment": """\
State,2007,2008,2009
ALDER,4.0,6.0,9.0
BIRCH,5.0,5.5,8.0
CEDAR POINT,5.0,8.0,10.0
DOGWOOD,8.0,7.0,7.5
ELM,0.0,3.0,4.0
FIR,6.0,6.5,7.0
ISLE OF YEW,5.5,6.0,6.5
""",
    "county_deaths": """\
County,County Code,Year,Injury Intent,Deaths,Population
"Ash County, ZZ",6001,2007,Suicide,10,20000
"Ash County, ZZ",6001,2007,Unintentional,25,20000
"Bay County, ZZ",6003,2007,Suicide,12,80000
Cove County,6005,2007,Suicide,30,100000
"Dune County, ZZ",6007,2007,Suicide,11,50000
"Ash County, ZZ",6001,2008,Suicide,8,20000
"Bay County, ZZ",6003,2008,Suicide,20,80000
Cove County,6005,2008,Suicide,33,100000
""",
    "county_unemployment": """\
County,Annual 2007,Annual 2008,Annual 2009
Ash County,6.0,7.0,7.5
Bay County,4.0,4.5,5.0
Cove County,5.0,8.0,9.0
""",
}


def write_example(output_dir: Path) -> dict[str, str]:
    """Write five CSV files and two SQLite boundary databases, and return their locations by source name."""
    locations = {}
    for source, text in CSV_TEXTS.items():
        (output_dir / f"{source}.csv").write_text(text)
        locations[source] = str(output_dir / f"{source}.csv")
    boundaries = {
        "state": [
            {"fid": 1, "state_name": name}
            for name in ("Alder", "Cedar Point", "Dogwood", "Elm", "Fir")
        ],
        "county": [
            {**dict.fromkeys(COUNTY_ATTRIBUTES), "geoid20": code}
            for code in ("06001", "06003", "bad")
        ],
    }
    geometry_metadata = {
        "f_geometry_column": "GEOMETRY",
        "geometry_type": 6,
        "coord_dimension": 2,
        "srid": 4326,
    }
    for grain, rows in boundaries.items():
        tables = {
            "outlines": [
                {"ogc_fid": fid, "GEOMETRY": multi_polygon_wkb([square(fid, 0)]), **row}
                for fid, row in enumerate(rows, 1)
            ],
            "geometry_columns": [
                {"f_table_name": name, **geometry_metadata, "geometry_format": "WKB"}
                for name in ("outlines", "lakes")
            ],
        }
        write_sqlite(output_dir / f"{grain}.db", tables)
        locations[f"{grain}_boundaries"] = f"{output_dir}/{grain}.db#outlines"
    return locations


def write_sqlite(path: Path, tables: Mapping[str, Sequence[dict]]) -> None:
    with closing(sqlite3.connect(path)) as connection, connection:
        for name, rows in tables.items():
            columns = [
                f"{column} INTEGER PRIMARY KEY" if column == "ogc_fid" else column
                for column in rows[0]
            ]
            connection.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join(f':{key}' for key in rows[0])})",
                rows,
            )
