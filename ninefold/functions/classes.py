"""Tertile assignment, bivariate class labels and their fill colours."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fill colours by class. The first digit is the unemployment tile, the second the death-rate tile.
PALETTE = {
    "1.1": "#fffdf0",
    "1.2": "#e6f1e0",
    "1.3": "#d4e5f7",
    "2.1": "#fdf3ab",
    "2.2": "#bfdebe",
    "2.3": "#a1c7eb",
    "3.1": "#e6d201",
    "3.2": "#7ec6b0",
    "3.3": "#007fc4",
}


def tile_by_thresholds(value_col: str, lower: Column, upper: Column) -> Column:
    """Return 1 for values <= ``lower``, 2 for values <= ``upper``, else 3; null if the value or thresholds are null."""
    value = F.col(value_col)
    return F.when(value <= lower, 1).when(value <= upper, 2).when(value > upper, 3)


def class_label(first_tile: Column, second_tile: Column) -> Column:
    """Combine two tiles into a label such as ``2.3``; null if either is null."""
    return F.concat(first_tile.cast("string"), F.lit("."), second_tile.cast("string"))


def split_class_label(label: str) -> tuple[Column, Column]:
    """Split a class label into its two tiles."""
    return F.substring_index(label, ".", 1).cast("int"), F.substring_index(
        label, ".", -1
    ).cast("int")


def fill_color(label: str, palette: Mapping[str, str] = PALETTE) -> Column:
    """Look up the fill colour for a class label; null if the label is not in the palette."""
    entries = ",".join(f"{name}:{color}" for name, color in palette.items())
    return F.try_element_at(F.str_to_map(F.lit(entries)), F.col(label))
