"""Study configuration: the years and cause of death that an atlas covers."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Study:
    """An inclusive range of years and one cause of death, spelt as in the sources.

    ``cause`` filters the state deaths, and also the county deaths unless ``intent`` overrides it.
    Layers are named after the cause, or after ``topic`` where map projects expect fixed names.

    With ``strict`` set, a corrupt CSV record or a malformed number in a state source fails the job.
    County values are always parsed leniently, because their sources replace suppressed small counts with text.
    """

    first_year: int = 2007
    last_year: int = 2011
    cause: str = "Suicide"
    strict: bool = False
    intent: str | None = None
    topic: str | None = None

    def __post_init__(self) -> None:
        if self.last_year < self.first_year:
            raise ValueError(
                f"the study ends in {self.last_year}, before it starts in {self.first_year}"
            )
        if len(self.years) > 100:
            raise ValueError(
                "layers are named by two-digit years, so a study spans 100 years at most"
            )

    @property
    def years(self) -> range:
        """All years of the study."""
        return range(self.first_year, self.last_year + 1)

    @property
    def change_years(self) -> range:
        """The years that have a year-over-year change, which is all but the first."""
        return self.years[1:]

    @property
    def county_intent(self) -> str:
        """The injury intent used to filter county deaths. Defaults to ``cause``."""
        return self.cause if self.intent is None else self.intent

    @property
    def cause_slug(self) -> str:
        """The topic or cause as it appears in layer names: ``Heart disease`` becomes ``heart_disease``."""
        return (
            "_".join(re.findall(r"[a-z0-9]+", (self.topic or self.cause).lower()))
            or "deaths"
        )

    def covers(self, year_column: str) -> Column:
        """Return a predicate that is true when ``year_column`` is within the study period."""
        return F.col(year_column).between(self.first_year, self.last_year)


DEFAULT_STUDY = Study()
