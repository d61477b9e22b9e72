"""Imputation and smoothing for small counties, whose death counts are suppressed and whose yearly rates are noisy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.skew import with_group_totals
from ninefold.plans import counties
from ninefold.plans.counties import COUNTY_KEY, county_suicide_rates
from ninefold.sources.tables import read_source
from ninefold.study import DEFAULT_STUDY, Study

# The publisher's placeholder for a count from 1 to 4.
SUPPRESSED_MARKER = "Suppressed"

_GROUP_KEY = ["state", "year"]

# Chebyshev nodes on [0, 1], enough to make the interpolation accurate to double precision.
_CHEBYSHEV_NODES = [(1 - math.cos(math.pi * index / 23)) / 2 for index in range(24)]


def estimate_censored_rates(df: DataFrame) -> DataFrame:
    """Estimate the maximum-likelihood death rate per state and year, treating null ``deaths`` as 1 to 4.

    At the maximum, the deaths imputed for the suppressed rows equal their expected deaths at the
    resulting rate. The imputed count lies between 1 and 4 per row, and the expected count is a
    smooth function of it. A single scan therefore evaluates a fixed grid of candidates for all groups
    and interpolates the fixed point, whereas an iterative solver would need one scan per step.
    """
    group_aggs = {
        "known_rows": F.count("deaths"),
        "suppressed_rows": F.count_if(F.isnull("deaths")),
        "known": F.sum(F.zeroifnull("deaths").cast("double")),
        "exposure": F.sum(F.col("population").cast("double")),
    }
    known_deaths = F.col("known")
    is_suppressed = F.isnull("deaths")
    imputed = _imputed_deaths(F.col("point"))
    residual = F.log1p((F.col("expected") - imputed) / (known_deaths + imputed))
    trials = (
        with_group_totals(
            df.select(*_GROUP_KEY, "deaths", "population"), _GROUP_KEY, group_aggs
        )
        .withColumn(
            "point", F.explode_outer(F.when(is_suppressed, F.lit(_CHEBYSHEV_NODES)))
        )
        .withColumn(
            "mean", F.col("population") * (known_deaths + imputed) / F.col("exposure")
        )
        .groupBy(*_GROUP_KEY, *group_aggs, "point")
        .agg(F.sum(_expected_suppressed_count(F.col("mean"))).alias("expected"))
        .groupBy(*_GROUP_KEY, *group_aggs)
        .agg(
            F.collect_list(
                F.when(F.isnotnull("point"), F.struct("point", residual.alias("miss")))
            ).alias("trials")
        )
    )
    suppressed_deaths = F.when(
        F.col("suppressed_rows") > 0, _imputed_deaths(_interpolate_root("trials"))
    ).otherwise(0.0)
    return trials.withColumn("suppressed_suicides", suppressed_deaths).selectExpr(
        *_GROUP_KEY,
        "known_rows",
        "suppressed_rows",
        "100 * ((known + suppressed_suicides) / exposure) AS suicide_percent",
        "suppressed_suicides",
    )


def _imputed_deaths(point: Column) -> Column:
    """Map ``point`` to a group's suppressed deaths, from 1 per row at point 0 to 4 per row at point 1.

    The mapping is linear in the log of the group's total, the scale on which the expected count is smoothest.
    """
    min_suppressed = F.col("suppressed_rows")
    min_total = F.col("known") + min_suppressed
    return min_suppressed + min_total * F.expm1(
        point * F.log1p(F.try_divide(3 * min_suppressed, min_total))
    )


def _expected_suppressed_count(mean: Column) -> Column:
    """Return the expected value of a Poisson count with this mean, conditional on it being 1 to 4."""
    return (24 + mean * (24 + mean * (12 + mean * 4))) / (
        24 + mean * (12 + mean * (4 + mean))
    )


def _interpolate_root(trials_column: str) -> Column:
    """Find the ``point`` at which the residual ``miss`` is zero, using inverse Lagrange interpolation."""

    def lagrange_term(trial: Column) -> Column:
        others = F.filter(trials_column, lambda other: other.point != trial.point)
        return F.aggregate(
            others,
            trial.point,
            lambda acc, other: acc * other.miss / (other.miss - trial.miss),
        )

    return F.aggregate(
        trials_column, F.lit(0.0), lambda acc, trial: acc + lagrange_term(trial)
    )


def with_smoothed_rate(rates: DataFrame) -> DataFrame:
    """Add ``smoothed_percent``, the empirical Bayes rate within each state and year (Marshall, 1991).

    The between-county variance in excess of sampling noise determines the weight of each county's
    own rate. The smaller its population, the more it is shrunk towards the state rate.
    """
    deaths = F.col("suicides").cast("double")
    population = F.col("population").cast("double")
    means = {
        "mean_deaths": F.avg(deaths),
        "mean_people": F.avg(population),
        "mean_square": F.avg(deaths * deaths / population),
    }
    return (
        with_group_totals(rates, _GROUP_KEY, means)
        .selectExpr("*", "mean_deaths / mean_people AS state_rate")
        .selectExpr(
            "*",
            "(mean_square - state_rate) / mean_people - state_rate * state_rate AS variance",
        )
        .selectExpr(
            "*",
            "if(variance > 0, variance / (variance + state_rate / population), 0) AS weight",
        )
        .selectExpr(
            *rates.columns,
            "100 * (state_rate + weight * (suicides / population - state_rate)) AS smoothed_percent",
        )
    )


@job
def estimate_suppressed_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each state's yearly death rate and number of suppressed deaths from its county data."""
    raw_deaths = read_source(spark, data_dir, "county_deaths").withColumn(
        "is_withheld", F.col("deaths") == SUPPRESSED_MARKER
    )
    study_deaths = counties.stage_deaths(raw_deaths, keep=["is_withheld"]).filter(
        counties.is_in_study(study)
    )
    return estimate_censored_rates(
        study_deaths.filter("population > 0 AND (is_withheld OR deaths >= 0)")
    )


@job
def smoothed_county_rates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Smooth the rates of small counties by shrinking them towards their state's rate."""
    rates = county_suicide_rates(spark, data_dir, study).filter(
        "suicides >= 0 AND population > 0"
    )
    return with_smoothed_rate(
        rates.select(*COUNTY_KEY, "year", "suicides", "population", "suicide_percent")
    )
