"""Input table schemas: the columns the atlas requires from each table and their CSV headers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from ninefold.study import Study


@dataclass(frozen=True)
class SourceLayout:
    """The schema and CSV header mapping of one input table.

    ``headers`` lists only columns whose CSV header differs from their name, and ``types`` only
    non-string columns. A wide table has an additional column per year, named ``year_prefix`` plus
    the year, with the CSV header ``year_header_prefix`` plus the year.
    """

    columns: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    year_prefix: str | None = None
    year_header_prefix: str = ""

    def year_columns(self, study: Study) -> dict[int, str]:
        """Map each study year to its column name. The result is empty if the table is not wide."""
        return (
            {year: f"{self.year_prefix}{year}" for year in study.years}
            if self.year_prefix
            else {}
        )

    def needed_columns(self, study: Study) -> list[str]:
        """Return the columns required to run the study."""
        return [*self.columns, *self.year_columns(study).values()]

    def data_type(self, column: str) -> str:
        """Return a column's Spark SQL type."""
        return self.types.get(column, "string")

    def header(self, column: str) -> str:
        """Return a column's CSV header."""
        if column[:-4] == self.year_prefix and column[-4:].isdigit():
            return self.year_header_prefix + column[-4:]
        return self.headers.get(column, column)


# Census attributes copied from a county boundary to its map features.
COUNTY_ATTRIBUTES = (
    "statefp20",
    "countyfp20",
    "countyns20",
    "geoid20",
    "name20",
    "namelsad20",
    "lsad20",
    "classfp20",
    "mtfcc20",
    "csafp20",
    "cbsafp20",
    "metdivfp20",
    "funcstat20",
    "aland20",
    "awater20",
    "intptlat20",
    "intptlon20",
)

# Maps the metric tables' column names to the publishers' CSV headers.
_METRIC_CSV_HEADERS = {
    "state": "State",
    "state_fips": "state_FIPS",
    "county": "County",
    "county_code": "County Code",
    "data_year": "Year",
    "cause_name": "Cause Name",
    "cause_detail": "Cause Detail",
    "injury_intent": "Injury Intent",
    "deaths": "Deaths",
    "population": "Population",
    "notes": "Notes",
}

LAYOUTS = {
    "state_population": SourceLayout(
        ("state_name", "state_fips"),
        _METRIC_CSV_HEADERS,
        year_prefix="pop_",
        year_header_prefix="pop_",
    ),
    "state_deaths": SourceLayout(
        ("state", "data_year", "cause_name", "deaths"),
        _METRIC_CSV_HEADERS,
        {"data_year": "int"},
    ),
    "state_unemployment": SourceLayout(
        ("state",), _METRIC_CSV_HEADERS, year_prefix="rate_"
    ),
    "county_deaths": SourceLayout(
        (
            "state",
            "county",
            "county_code",
            "data_year",
            "injury_intent",
            "deaths",
            "population",
        ),
        _METRIC_CSV_HEADERS,
        {"data_year": "int"},
    ),
    "county_unemployment": SourceLayout(
        ("state", "county"),
        _METRIC_CSV_HEADERS,
        year_prefix="annual_",
        year_header_prefix="Annual ",
    ),
    "state_boundaries": SourceLayout(
        ("ogc_fid", "geom", "fid", "state_name"),
        types={"ogc_fid": "bigint", "geom": "binary", "fid": "bigint"},
    ),
    "county_boundaries": SourceLayout(
        ("ogc_fid", "geom", *COUNTY_ATTRIBUTES),
        types={
            "ogc_fid": "bigint",
            "geom": "binary",
            "aland20": "bigint",
            "awater20": "bigint",
        },
    ),
    "geometry_columns": SourceLayout(
        (
            "grain",
            "f_table_name",
            "f_geometry_column",
            "geometry_type",
            "coord_dimension",
            "srid",
            "geometry_format",
        ),
        types={"geometry_type": "int", "coord_dimension": "int", "srid": "int"},
    ),
}

STATE_METRIC_SOURCES = ("state_population", "state_deaths", "state_unemployment")
COUNTY_METRIC_SOURCES = ("county_deaths", "county_unemployment")
COUNTY_LAYER_SOURCES = (*COUNTY_METRIC_SOURCES, "county_boundaries")
BOUNDARY_SOURCES = ("state_boundaries", "county_boundaries")
LAYER_SOURCES = (*STATE_METRIC_SOURCES, *COUNTY_METRIC_SOURCES, *BOUNDARY_SOURCES)
CATALOG = "geometry_columns"
ATLAS_SOURCES = (*LAYER_SOURCES, CATALOG)
