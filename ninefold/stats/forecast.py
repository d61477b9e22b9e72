"""Forecast each county's death rate for a year that has unemployment data but no death counts.

Historical rates are reliable for large counties and noisy for small ones, so the forecast shrinks
each county's rate towards its state's. The weights are fitted on one-step-ahead forecasts of earlier
years by least absolute deviations (LAD), which is robust to outliers.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.panel import union_by_name
from ninefold.operators.skew import join_summary
from ninefold.plans import counties
from ninefold.plans.counties import COUNTY_KEY
from ninefold.runtime import checkpoint
from ninefold.sources.layouts import COUNTY_METRIC_SOURCES
from ninefold.sources.store import Store
from ninefold.sources.tables import read_sources
from ninefold.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

# Every feature is expressed as a rate, so one set of weights fits both high-rate and low-rate states.
_FEATURES = {
    "level": "state_rate",
    "trusted_excess": "(own_rate - state_rate) * trust",
    "excess": "own_rate - state_rate",
    "last_move": "last_percent - own_rate",
    "size_effect": "state_rate * trust",
    "rise_effect": "state_rate * tanh(unemployment_rise / 10)",
    "gap_effect": "state_rate * tanh(unemployment_gap / 10) * (1 - trust)",
}
# Default when the training data is uninformative: the state rate plus the county's credibility-weighted excess.
_PRIOR_WEIGHTS = np.array(
    [float(name in ("level", "trusted_excess")) for name in _FEATURES]
)

# Expected number of deaths at which a county's history gets a credibility weight (``trust``) of 0.5.
_HALF_CREDIBILITY_DEATHS = 20

# Fitting stops when an iteration reduces the absolute error by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_PASSES = 100


def forecast_rates(
    rates_df: DataFrame, unemployment_df: DataFrame, year: int
) -> DataFrame:
    """Return ``last_percent, actual_percent, predicted_percent`` for ``year``, for counties with a prior-year rate."""
    histories_df = checkpoint(
        _build_county_histories(rates_df, unemployment_df).filter(F.col("year") < year)
    )
    examples_df = checkpoint(_build_examples(histories_df))
    weights = _fit_lad_weights(
        examples_df.filter(F.col("target_year") < year).dropna(subset="actual_percent")
    )
    prediction = F.round(F.greatest(F.lit(0.0), _linear_predictor(weights)), 10).alias(
        "predicted_percent"
    )
    return examples_df.filter(F.col("target_year") == year).select(
        *COUNTY_KEY, "last_percent", "actual_percent", prediction
    )


def forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the naive prior-year baseline."""
    return forecast_df.selectExpr(
        "count(actual_percent) AS county_count",
        "avg(abs(predicted_percent - actual_percent)) AS forecast_error",
        "avg(abs(last_percent - actual_percent)) AS repeat_error",
    )


def _build_county_histories(
    rates_df: DataFrame, unemployment_df: DataFrame
) -> DataFrame:
    """Return cumulative totals and the next year's unemployment and rate for each county-year with a rate."""
    known_rates_df = rates_df.dropna(subset="suicide_percent").drop(
        "unemployment_percent"
    )
    yearly_df = (
        union_by_name([known_rates_df, unemployment_df])
        .groupBy(*COUNTY_KEY, "year")
        .agg(
            F.avg("suicide_percent").alias("rate"),
            F.avg(F.abs("population")).alias("people"),
            F.avg("unemployment_percent").alias("jobless"),
        )
    )
    cumulative_window = Window.partitionBy(*COUNTY_KEY).orderBy("year")
    next_year_window = cumulative_window.rangeBetween(1, 1)
    return yearly_df.select(
        "*",
        F.sum("people").over(cumulative_window).alias("exposure"),
        F.sum(F.col("rate") * F.col("people")).over(cumulative_window).alias("events"),
        F.max("jobless").over(next_year_window).alias("next_jobless"),
        F.max("rate").over(next_year_window).alias("next_rate"),
    ).dropna(subset="rate")


def _build_examples(histories_df: DataFrame) -> DataFrame:
    """Build one example per county-year: the next year's rate as the label, and features that do not leak it."""
    cumulative_window = Window.partitionBy("state").orderBy("year")
    state_stats_df = (
        histories_df.groupBy("state", "year")
        .agg(
            F.sum(F.col("rate") * F.col("people")).alias("events"),
            F.sum("people").alias("people"),
            F.avg("jobless").alias("state_jobless"),
        )
        .withColumn(
            "state_rate",
            F.sum("events").over(cumulative_window)
            / F.sum("people").over(cumulative_window),
        )
        .drop("events", "people")
    )
    feature_inputs_df = join_summary(
        histories_df, state_stats_df, ["state", "year"]
    ).selectExpr(
        *COUNTY_KEY,
        "year + 1 AS target_year",
        "rate AS last_percent",
        "next_rate AS actual_percent",
        "state_rate",
        "events / exposure AS own_rate",
        f"1 - {_HALF_CREDIBILITY_DEATHS} / ({_HALF_CREDIBILITY_DEATHS} + abs(state_rate) / 100 * exposure) AS trust",
        "nanvl(zeroifnull(next_jobless - jobless), 0) AS unemployment_rise",
        "nanvl(zeroifnull(jobless - state_jobless), 0) AS unemployment_gap",
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    return feature_inputs_df.selectExpr(
        *COUNTY_KEY, "target_year", "last_percent", "actual_percent", *feature_exprs
    )


def _linear_predictor(weights: np.ndarray) -> Column:
    return sum(
        F.col(name) * float(f"{weight:.9e}") for name, weight in zip(_FEATURES, weights)
    )


def _fit_lad_weights(train_df: DataFrame) -> np.ndarray:
    """Fit LAD weights by iteratively reweighted least squares, with one scan per iteration for the normal equations."""
    cross_products = ", ".join(
        f"sum(weight * {a} * {b})"
        for a in _FEATURES
        for b in [*_FEATURES, "actual_percent"]
    )
    weights, prev_error = _PRIOR_WEIGHTS, np.inf
    for _ in range(_MAX_PASSES):
        # The floor prevents an example with a near-zero residual from dominating the fit.
        abs_error = F.greatest(
            F.abs(F.col("actual_percent") - _linear_predictor(weights)),
            F.abs("level") / 50,
            F.lit(1e-12),
        )
        weighted_df = train_df.withColumn("weight", 1 / abs_error)
        count, total_error, sums = weighted_df.selectExpr(
            "count(*)", "sum(1 / weight)", f"array({cross_products})"
        ).first()
        if count == 0 or total_error > prev_error * (1 - _CONVERGENCE_TOLERANCE):
            return weights
        prev_error = total_error
        normal_equations = np.reshape(sums, (len(_FEATURES), -1))
        lhs = normal_equations[:, :-1]
        rhs = normal_equations[:, -1]
        # A ridge penalty equivalent to about one example keeps underdetermined weights at their prior.
        ridge = np.median(np.diag(lhs)) / count + 1e-12
        weights = np.linalg.lstsq(
            lhs + ridge * np.eye(len(lhs)), rhs + ridge * _PRIOR_WEIGHTS
        )[0]
    raise ArithmeticError(
        f"the forecast's weights did not settle in {_MAX_PASSES} passes"
    )


@job
def forecast_county_rates(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Forecast the study's last year with its deaths held out, and store the forecast and naive baseline errors."""
    sources = read_sources(spark, data_dir, *COUNTY_METRIC_SOURCES)
    unemployment_df = counties.clean_unemployment(sources["county_unemployment"], study)
    forecast_df = forecast_rates(
        counties.panel(sources, study), unemployment_df, study.last_year
    )
    errors_df = (
        Store(spark, output)
        .table("forecast_errors")
        .write(forecast_errors(forecast_df))
    )
    if log.isEnabledFor(logging.INFO):
        log.info("forecast of %d: %s", study.last_year, errors_df.first().asDict())
    return forecast_df
