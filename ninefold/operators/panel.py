"""Reshape and compare area-by-year panels. Data is kept in long format, so one query plan covers all years."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ninefold.operators.skew import join_with_salting


def unpivot_years(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    year_columns: Mapping[int, str],
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and year. Null values are kept; unlisted columns are never read."""
    year_values = [
        F.col(f"`{column}`").alias(str(year)) for year, column in year_columns.items()
    ]
    return wide_df.unpivot(list(id_cols), year_values, "year", value_col).withColumn(
        "year", F.col("year").cast("int")
    )


def join_wide(
    df: DataFrame,
    wide_df: DataFrame,
    keys: Sequence[str],
    year_values: Mapping[int, Column],
    value_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Inner join a wide table, adding the ``year_values`` entry for each row's year as ``value_col``.

    ``year_values`` must cover consecutive years. Unlike a join with `unpivot_years`, this shuffles one row per area.
    ``source`` is the table that ``wide_df`` derives from, as in `join_with_salting`.
    """
    values_array = F.array(
        *(year_values[year] for year in range(min(year_values), max(year_values) + 1))
    )
    joined = join_with_salting(
        df, wide_df.select(*keys, values_array.alias("_by_year")), keys, source
    )
    return joined.selectExpr(
        *df.columns, f"get(_by_year, year - {min(year_values)}) AS {value_col}"
    )


def compute_year_changes(
    panel: DataFrame,
    keys: Sequence[str],
    *,
    keep: Sequence[str] = (),
    carry: Sequence[str] = (),
    subtract: Sequence[str] = (),
    span: int = 1,
) -> DataFrame:
    """Self-join each row to the rows with the same keys ``span`` years later.

    The result has the keys, the earlier row's ``keep`` columns, ``year_from`` and ``year_to``,
    ``X_from`` and ``X_to`` for each X in ``carry``, and later minus earlier as ``X_diff`` for each X
    in ``subtract``. Unlike ``lag``, the join never substitutes another year for a missing one, and duplicate
    keys produce every combination. ``panel`` is scanned several times, so it should be a table or a checkpoint.
    """
    value_cols = [*carry, *subtract]
    earlier = panel.selectExpr(
        *keys,
        *keep,
        "year AS year_from",
        f"try_add(year, {span}) AS year_to",
        *(f"{name} AS {name}_from" for name in value_cols),
    )
    later = panel.selectExpr(
        *keys, "year AS year_to", *(f"{name} AS {name}_to" for name in value_cols)
    )
    return join_with_salting(
        earlier, later, [*keys, "year_to"], source=panel
    ).selectExpr(
        *keys,
        *keep,
        "year_from",
        "year_to",
        *(f"{name}_{suffix}" for name in carry for suffix in ("from", "to")),
        *(f"{name}_to - {name}_from AS {name}_diff" for name in subtract),
    )


def with_next_year(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each row with the next year's rows for the same keys, added as the struct column ``later``.

    This needs one shuffle where `compute_year_changes` needs two, but processes all rows of a key in one
    task. Use it for data already aggregated to a few rows per key and year.
    """
    next_year_window = Window.partitionBy(*keys).orderBy("year").rangeBetween(1, 1)
    value_struct = F.struct(*summaries.drop(*keys).columns)
    paired = summaries.withColumn(
        "later", F.collect_list(value_struct).over(next_year_window)
    )
    return paired.withColumn("later", F.explode("later"))


def year_suffix(year: int) -> str:
    """Return the last two digits of a year, e.g. ``07`` for 2007."""
    return f"{year % 100:02d}"


def select_year(
    panel: DataFrame, year: int, cols_to_suffix: Sequence[str]
) -> DataFrame:
    """Filter to one year and append its two-digit suffix to the column names in ``cols_to_suffix``."""
    renames = {column: f"{column}_{year_suffix(year)}" for column in cols_to_suffix}
    return panel.filter(F.col("year") == year).withColumnsRenamed(renames)


def select_year_pair(changes: DataFrame, year_from: int, year_to: int) -> DataFrame:
    """Filter to one year pair and replace the ``_from`` and ``_to`` column suffixes with the two-digit years."""
    pair_df = changes.filter(
        (F.col("year_from") == year_from) & (F.col("year_to") == year_to)
    ).drop("year_from", "year_to")
    renames = {
        column: column.removesuffix(suffix) + year_suffix(year)
        for suffix, year in (("from", year_from), ("to", year_to))
        for column in pair_df.columns
        if column.endswith(f"_{suffix}")
    }
    return pair_df.withColumnsRenamed(renames)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
