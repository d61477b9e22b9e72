"""The exact (Clopper-Pearson) upper confidence bound of a binomial rate, as a Spark expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECTION_STEPS = 40


def upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the rate at which P(X <= ``events``) in ``trials`` equals ``alpha``, or 1 if every trial is an event.

    The true rate exceeds this bound with probability at most ``alpha``.
    """

    def bisect_step(interval: Column, _: Column) -> Column:
        midpoint = (interval.low + interval.high) / 2
        return F.when(
            _binomial_cdf(events, trials, midpoint) > alpha,
            _interval(midpoint, interval.high),
        ).otherwise(_interval(interval.low, midpoint))

    bisected = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        _interval(events / trials, F.lit(1.0)),
        bisect_step,
    )
    return F.when(events < trials, bisected.high).otherwise(1.0)


def _interval(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def _binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Compute the binomial CDF. Requires a ``rate`` of at least ``events / trials``."""
    non_events = trials - events
    log_coefficient = (
        _log_factorial(trials) - _log_factorial(events) - _log_factorial(non_events)
    )
    last_term = F.exp(
        log_coefficient + events * F.log(rate) + non_events * F.log1p(-rate)
    )
    # Terms more than ten standard deviations below the last one are negligible in double precision.
    first_k = F.greatest(events - F.ceil(10 * F.sqrt(events)) - 50, F.lit(0))
    inverse_odds = (1 - rate) / rate
    relative_sum = F.aggregate(
        F.sequence(first_k, events),
        F.lit(0.0),
        lambda acc, k: 1 + acc * inverse_odds * k / (trials - k + 1),
    )
    return last_term * relative_sum


def _log_factorial(n: Column) -> Column:
    """Compute log(n!). For n > 20 this uses Stirling's series, which is accurate to twelve decimal places."""
    correction = 1 / (12.0 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = (n + 0.5) * F.log(n) - n + math.log(2 * math.pi) / 2 + correction
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
