"""Normalise area names for use as join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(name: Column | str) -> Column:
    """Capitalise every run of letters: ``o'brien-SMITH`` becomes ``O'Brien-Smith``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(name, r"\p{L}+", " $0")
    titled = F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
    # Explicit null handling keeps a join's inferred IS NOT NULL filter from evaluating the expression again.
    return F.when(F.isnotnull(name), F.coalesce(titled, F.lit("")))


def before_comma(name: Column | str) -> Column:
    """Return the text before the first comma, untrimmed: ``Ash County, ZZ`` becomes ``Ash County``."""
    return F.substring_index(name, ",", 1)
