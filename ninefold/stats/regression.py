"""Least-squares regressions of death rates on unemployment."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.measures import snap_to_zero
from ninefold.jobs import job
from ninefold.operators.panel import with_next_year
from ninefold.operators.skew import with_group_totals
from ninefold.plans.counties import COUNTY_KEY, MEASURES, county_suicide_rates
from ninefold.runtime import create_small_df
from ninefold.study import DEFAULT_STUDY, Study

# Differences of decimal values are treated as equal when they are within this tolerance.
_CONSTANT_DIFF_TOLERANCE = 1e-9

# Variance below this fraction of the total is treated as floating-point error.
_RELATIVE_VARIANCE_TOLERANCE = 1e-11


def fit_change_regressions(rates: DataFrame, x: str, y: str) -> DataFrame:
    """Regress counties' year-over-year changes per state, returning ``pair_count, slope, intercept, r_squared``.

    The estimates are null if a state has fewer than three pairs or its change in ``x`` is constant.
    """
    sums = {
        "pair_count": F.sum("n"),
        "sum_x": F.sum(F.expr("n * x")),
        "sum_y": F.sum(F.expr("n * y")),
    }
    state_stats = (
        with_group_totals(_compute_change_moments(rates, x, y), ["state"], sums)
        .selectExpr("*", "sum_x / pair_count AS mean_x", "sum_y / pair_count AS mean_y")
        .groupBy("state", "pair_count", "mean_x", "mean_y")
        .agg(
            F.expr("sum(n * (xx + (x - mean_x) * (x - mean_x))) AS xx"),
            F.expr("sum(n * (xy + (x - mean_x) * (y - mean_y))) AS xy"),
            F.expr("sum(n * (yy + (y - mean_y) * (y - mean_y))) AS yy"),
            (F.max("high_x") - F.min("low_x") >= _CONSTANT_DIFF_TOLERANCE).alias(
                "x_moves"
            ),
            (F.max("high_y") - F.min("low_y") >= _CONSTANT_DIFF_TOLERANCE).alias(
                "y_moves"
            ),
        )
        .withColumn(
            "slope", F.expr("if(pair_count >= 3 AND x_moves, try_divide(xy, xx), NULL)")
        )
    )
    estimates = {
        "slope": F.col("slope"),
        "intercept": F.expr("mean_y - slope * mean_x"),
        "r_squared": F.expr("if(y_moves, try_divide(slope * xy, yy), NULL)"),
    }
    estimate_columns = (
        snap_to_zero(value, 1e-12).alias(name) for name, value in estimates.items()
    )
    return state_stats.select("state", "pair_count", *estimate_columns)


def _compute_change_moments(rates: DataFrame, x: str, y: str) -> DataFrame:
    """Compute the count, means, variances, covariance and ranges of the changes per county and year pair.

    Duplicate rows pair many-to-many across the two years. The moments of their differences are
    derived from each year's moments, so the cross product is never materialised.
    """
    yearly_aggs = [
        "count(*) AS n",
        "var_pop(x) AS xx",
        "covar_pop(x, y) AS xy",
        "var_pop(y) AS yy",
    ]
    change_exprs = [
        "n * later.n AS n",
        "xx + later.xx AS xx",
        "xy + later.xy AS xy",
        "yy + later.yy AS yy",
    ]
    for name in ("x", "y"):
        low, high = f"low_{name}", f"high_{name}"
        yearly_aggs += [
            f"avg({name}) AS {name}",
            f"min({name}) AS {low}",
            f"max({name}) AS {high}",
        ]
        change_exprs += [
            f"later.{name} - {name} AS {name}",
            f"later.{low} - {high} AS {low}",
        ]
        change_exprs += [f"later.{high} - {low} AS {high}"]
    complete_cases = rates.dropna(subset=[x, y]).selectExpr(
        *COUNTY_KEY, "year", f"{x} AS x", f"{y} AS y"
    )
    moments = complete_cases.groupBy(*COUNTY_KEY, "year").agg(*map(F.expr, yearly_aggs))
    return with_next_year(moments, COUNTY_KEY).selectExpr("state", *change_exprs)


def fit_fixed_effects(
    df: DataFrame, x: str, y: str, unit_key: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Regress ``y`` on ``x`` with unit and year fixed effects. The result is exact for unbalanced panels.

    Demeaning ``x``, ``y`` and the year indicators within each unit eliminates the unit effects
    (Frisch-Waugh-Lovell theorem). Spark sums the cross-products of the demeaned columns in one pass,
    which leaves a linear system with one equation per year.
    """
    complete_cases = df.dropna(subset=[x, y]).selectExpr(
        *unit_key, "year", f"{x} AS x", f"{y} AS y"
    )
    sums = _compute_within_unit_products(complete_cases, unit_key, years)
    result = (
        (sums.rows, sums.units, *_solve_slope_and_residual(sums))
        if sums.units
        else (0, 0, None, 0.0)
    )
    schema = "row_count bigint, county_count bigint, slope double, residual_sum_squares double"
    return create_small_df(df.sparkSession, [result], schema)


def _compute_within_unit_products(
    df: DataFrame, unit_key: Sequence[str], years: Sequence[int]
) -> Row:
    """Sum the demeaned cross-products into flattened matrices: ``measures``, year ``indicators`` and ``mixed``."""
    unit_aggs = ["count(*) AS n", "avg(x) AS mean_x", "avg(y) AS mean_y"]
    unit_aggs += ["var_pop(x) AS xx", "covar_pop(x, y) AS xy", "var_pop(y) AS yy"]
    for year in years:
        for name, term in (("n", "1D"), ("x", "x"), ("y", "y")):
            unit_aggs.append(f"sum(if(year = {year}, {term}, 0)) AS {name}_{year}")
    products = {
        "measures": ["n * xx", "n * xy", "n * xy", "n * yy"],
        "mixed": [
            f"{measure}_{year} - n_{year} * mean_{measure}"
            for year in years
            for measure in ("x", "y")
        ],
        "indicators": [
            f"n_{a} * ({int(a == b)} - n_{b} / n)" for a in years for b in years
        ],
    }
    matrix_exprs = [
        f"array({', '.join(f'sum({term})' for term in terms)}) AS {name}"
        for name, terms in products.items()
    ]
    unit_stats = df.groupBy(*unit_key).agg(*map(F.expr, unit_aggs))
    return unit_stats.selectExpr(
        "sum(n) AS rows", "count(*) AS units", *matrix_exprs
    ).first()


def _solve_slope_and_residual(sums: Row) -> tuple[float | None, float]:
    """Partial out the year effects, then return the slope and the residual sum of squares."""
    measures = np.reshape(sums.measures, (2, 2))
    mixed = np.reshape(sums.mixed, (-1, 2))
    indicators = np.reshape(sums.indicators, (len(mixed), len(mixed)))
    (xx, xy), (_, yy) = (
        measures
        - mixed.T
        @ np.linalg.pinv(indicators, _RELATIVE_VARIANCE_TOLERANCE, hermitian=True)
        @ mixed
    )
    slope = (
        float(xy / xx) if xx > _RELATIVE_VARIANCE_TOLERANCE * measures[0, 0] else None
    )
    residual = float(yy - (slope or 0.0) * xy)
    return slope, (
        residual if residual > _RELATIVE_VARIANCE_TOLERANCE * measures[1, 1] else 0.0
    )


@job
def state_regressions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Regress counties' year-over-year changes in death rate on their changes in unemployment, per state."""
    return fit_change_regressions(
        county_suicide_rates(spark, data_dir, study), *MEASURES
    )


@job
def two_way_fixed_effects(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the effect of unemployment on the death rate, controlling for county and year fixed effects."""
    return fit_fixed_effects(
        county_suicide_rates(spark, data_dir, study), *MEASURES, COUNTY_KEY, study.years
    )
