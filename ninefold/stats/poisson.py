"""Poisson regression of death counts, with mean ``population * exp(a[year] + b * unemployment)``.

Given the slope ``b``, each year's intercept ``a`` has a closed form, so only ``b`` needs a numerical search.
Rows are pre-aggregated by year and unemployment, and each scan evaluates many candidate slopes at once.
No value is squared, so an extreme but valid rate such as 1e200 cannot overflow.
"""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.plans.counties import county_suicide_rates
from ninefold.runtime import checkpoint, create_small_df
from ninefold.study import DEFAULT_STUDY, Study

_SLOPES_PER_SCAN = 127

# The search converges when its bounds are within this many ULPs, or about twelve significant digits.
_CONVERGENCE_ULPS = 4096


def fit_poisson(rates: DataFrame) -> DataFrame:
    """Fit the model by maximum likelihood and return ``term, estimate, exp_estimate``.

    All estimates are null if the likelihood has no unique finite maximum.
    """
    aggregated = checkpoint(
        rates.filter(
            "suicides >= 0 AND population > 0 AND unemployment_percent IS NOT NULL"
        )
        .groupBy("year", F.col("unemployment_percent").alias("x"))
        .agg(
            F.expr("sum(double(suicides)) AS deaths"),
            F.expr("sum(double(population)) AS exposure"),
        )
    )
    year_stats = {
        row.year: row for row in sorted(_summarise_years(aggregated).collect())
    }
    estimates = (
        _maximise_likelihood(aggregated, year_stats)
        if _has_finite_mle(year_stats)
        else [None] * (1 + len(year_stats))
    )
    terms = ["unemployment_percent", *(f"year_{year}" for year in year_stats)]
    coefficients = create_small_df(
        rates.sparkSession, list(zip(terms, estimates)), "term string, estimate double"
    )
    return coefficients.withColumn("exp_estimate", F.exp("estimate"))


def _summarise_years(aggregated: DataFrame) -> DataFrame:
    agg_exprs = [
        "sum(deaths) AS deaths",
        "sum(exposure) AS exposure",
        "try_divide(sum(deaths / pow(2, 128) * x), sum(deaths / pow(2, 128))) AS observed_mean",
        "min(x) AS low",
        "max(x) AS high",
        "max(if(deaths > 0, x, NULL)) > min(x) AS has_deaths_above_low",
        "min(if(deaths > 0, x, NULL)) < max(x) AS has_deaths_below_high",
    ]
    return aggregated.groupBy("year").agg(*map(F.expr, agg_exprs)).filter("deaths > 0")


def _has_finite_mle(year_stats: dict[int, Row]) -> bool:
    """Return False if all deaths occur at each year's minimum unemployment, or all at its maximum (separation)."""
    any_above_low = any(stats.has_deaths_above_low for stats in year_stats.values())
    return any_above_low and any(
        stats.has_deaths_below_high for stats in year_stats.values()
    )


def _maximise_likelihood(
    aggregated: DataFrame, year_stats: dict[int, Row]
) -> list[float]:
    """Return the slope ``b`` followed by each year's intercept ``a``.

    The score decreases in ``b``, so its sign change brackets the maximum. The bracket is subdivided by
    float64 bit pattern rather than by width, so eight scans suffice for a slope of any magnitude.
    """
    high = int(np.float64(1e300).view(np.int64))
    low = -high
    while high - low > _CONVERGENCE_ULPS:
        ordinals = [
            low + (high - low) * step // (_SLOPES_PER_SCAN + 1)
            for step in range(_SLOPES_PER_SCAN + 2)
        ]
        slopes = [
            math.copysign(np.int64(abs(ordinal)).view(np.float64), ordinal)
            for ordinal in ordinals
        ]
        trials = [
            list(rows)
            for _, rows in groupby(
                _compute_expectations(aggregated, year_stats, slopes),
                lambda row: row.trial,
            )
        ]
        lower_index = sum(
            sum(year_stats[row.year].deaths * row.mean for row in rows) < 0
            for rows in trials[1:-1]
        )
        low, high = ordinals[lower_index : lower_index + 2]
    # Treat the slope as zero if it changes no rate in the first thirteen digits, since that is numerical noise.
    has_effect = (
        abs(slopes[lower_index])
        * max(stats.high - stats.low for stats in year_stats.values())
        > 1e-13
    )
    intercepts = (
        math.log(year_stats[row.year].deaths) - row.log_weight
        for row in trials[lower_index]
    )
    return [slopes[lower_index] if has_effect else 0.0, *intercepts]


def _compute_expectations(
    aggregated: DataFrame, year_stats: dict[int, Row], slopes: list[float]
) -> list[Row]:
    """Per slope and year, return the log total weight and the expected minus observed death-weighted mean of ``x``."""

    def lookup_year_stat(field: str) -> Column:
        return F.create_map(
            *(
                F.lit(item)
                for year, row in year_stats.items()
                for item in (year, row[field])
            )
        )[F.col("year")]

    # To avoid overflow, normalise weights by total exposure and shift x by the endpoint with the largest exponent.
    reference_x = F.when(F.col("slope") > 0, lookup_year_stat("high")).otherwise(
        lookup_year_stat("low")
    )
    weighted = (
        aggregated.filter(F.col("year").isin(list(year_stats)))
        .select("*", F.posexplode(F.lit(np.array(slopes))).alias("trial", "slope"))
        .select(
            "trial",
            "year",
            (
                F.col("exposure")
                / lookup_year_stat("exposure")
                * F.exp(F.col("slope") * (F.col("x") - reference_x))
            ).alias("weight"),
            (F.log(lookup_year_stat("exposure")) + F.col("slope") * reference_x).alias(
                "log_unit"
            ),
            (F.col("x") - lookup_year_stat("observed_mean")).alias("x"),
        )
    )
    moments = [
        "log(sum(weight)) + max(log_unit) AS log_weight",
        "sum(weight * x) / sum(weight) AS mean",
    ]
    return sorted(
        weighted.groupBy("trial", "year").agg(*map(F.expr, moments)).collect()
    )


@job
def poisson_rate_model(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the death rate ratio per percentage point of unemployment, controlling for year."""
    return fit_poisson(county_suicide_rates(spark, data_dir, study))
