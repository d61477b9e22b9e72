"""Parse numbers from string cells. Only literals are accepted; cell text is never evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. Stricter than Spark's casts, which also allow tabs, "NaN", "1d" and hexadecimal.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,18} *+\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def _to_column(cell: Column | str) -> Column:
    return F.col(cell) if isinstance(cell, str) else cell


def _parsed_or_raise(value: Column, cell: Column, expected: str) -> Column:
    error_message = F.concat(
        F.lit(f"malformed cell: expected {expected}, found '"), cell, F.lit("'")
    )
    return F.when(cell.isNotNull(), F.coalesce(value, F.raise_error(error_message)))


def whole_number(cell: Column | str, strict: bool = False) -> Column:
    """Parse an optional sign and up to 18 digits as a bigint. Invalid text returns null, or raises if ``strict``."""
    cell = _to_column(cell)
    value = F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast("bigint"))
    return _parsed_or_raise(value, cell, "a whole number") if strict else value


def grouped_number(cell: Column | str, strict: bool = False) -> Column:
    """Parse an integer with optional thousands separators: ``1,280`` becomes 1280."""
    cell = _to_column(cell)
    value = whole_number(F.replace(cell, F.lit(",")))
    return _parsed_or_raise(value, cell, "a whole number") if strict else value


def number(cell: Column | str, strict: bool = False) -> Column:
    """Parse a finite decimal literal as a double. Invalid text returns null, or raises if ``strict``."""
    cell = _to_column(cell)
    parsed = cell.try_cast("double")
    value = F.when(cell.rlike(NUMBER_PATTERN) & (F.abs(parsed) < float("inf")), parsed)
    return _parsed_or_raise(value, cell, "a number") if strict else value


def truncate_area_code(code: Column, factor: int = 1000) -> Column:
    """Divide an area code by ``factor``, truncating towards zero: 41000 and 41750 both become 41."""
    return F.call_function("div", code, F.lit(factor))
