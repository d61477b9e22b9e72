"""Compute the correlation between death rates and unemployment across counties."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.measures import pearson, snap_to_zero, has_multiple_values
from ninefold.jobs import job
from ninefold.operators.ranking import POSITION, with_mean_ranks, with_position
from ninefold.plans.counties import MEASURES, county_suicide_rates
from ninefold.runtime import checkpoint, register_pickle_by_value
from ninefold.stats import resampling
from ninefold.stats.resampling import UNITS_PER_BLOCK, MOMENTS, resample_block
from ninefold.study import DEFAULT_STUDY, Study

register_pickle_by_value(resampling)

# The bootstrap interval is unreliable with fewer states than this.
MIN_STATES_FOR_INTERVAL = 10


def compute_correlations(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Return ``pair_count``, ``pearson`` and ``spearman`` per group.

    The coefficients are null if a group has fewer than three pairs or either measure is constant.
    """
    ranked_df = with_mean_ranks(
        df.select(*by, x, y).dropna(subset=[x, y]), by, {"x_rank": x, "y_rank": y}
    )
    is_defined = (F.count("*") >= 3) & has_multiple_values(x) & has_multiple_values(y)
    return ranked_df.groupBy(*by).agg(
        F.count("*").alias("pair_count"),
        F.when(is_defined, snap_to_zero(pearson(x, y), 1e-9)).alias("pearson"),
        F.when(is_defined, snap_to_zero(pearson("x_rank", "y_rank"), 1e-9)).alias(
            "spearman"
        ),
    )


def bootstrap_correlation(
    rates_df: DataFrame, x: str, y: str, num_resamples: int = 1000, seed: int = 1
) -> DataFrame:
    """Return each year's correlation with a 95% percentile interval from a cluster bootstrap over states.

    Each state is aggregated to six sufficient statistics and each resample is a weighted sum of them, so
    county rows are never replicated. The draws depend only on the seed and the order of the state names.
    """
    pairs_df = checkpoint(
        rates_df.dropna(subset=[x, y]).selectExpr(
            "year", "state", f"{x} AS x", f"{y} AS y"
        )
    )
    yearly_stats_df = checkpoint(
        pairs_df.groupBy("year").agg(
            F.count_distinct("state").alias("state_count"),
            F.when(
                has_multiple_values("x") & has_multiple_values("y"), pearson("x", "y")
            ).alias("pearson"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
    )
    broadcast_stats_df = F.broadcast(yearly_stats_df)
    centred_df = pairs_df.join(broadcast_stats_df, "year").selectExpr(
        "year", "state", "x - mean_x AS x", "y - mean_y AS y"
    )
    intervals_df = (
        _compute_resampled_correlations(centred_df, num_resamples, seed)
        .groupBy("year")
        .agg(F.percentile("correlation", [0.025, 0.975]).alias("ends"))
    )
    bounds = F.when(
        F.col("pearson").isNotNull()
        & (F.col("state_count") >= MIN_STATES_FOR_INTERVAL),
        F.col("ends"),
    )
    result_cols = {
        "pearson": F.col("pearson"),
        "lower_bound": bounds[0],
        "upper_bound": bounds[1],
    }
    # Round because the last digits depend on floating-point summation order, which can vary between runs.
    return yearly_stats_df.join(intervals_df, "year", "left").select(
        "year",
        "state_count",
        *(F.round(value, 12).alias(name) for name, value in result_cols.items()),
    )


def _compute_resampled_correlations(
    pairs_df: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Return ``year, correlation`` for each resample in which both measures have non-zero variance."""

    def draw_resamples(block: pa.Table) -> pa.Table:
        return resample_block(block, num_resamples, seed)

    state_moments_df = pairs_df.groupBy("year", "state").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in MOMENTS.items())
    )
    return (
        with_position(state_moments_df, ["year"], ["state"])
        .withColumn("block", F.expr(f"({POSITION} - 1) div {UNITS_PER_BLOCK}"))
        .groupBy("year", "block")
        .applyInArrow(
            draw_resamples,
            f"year int, resample bigint, {', '.join(f'{moment} double' for moment in MOMENTS)}",
        )
        .groupBy("year", "resample")
        .agg(*(F.sum(moment).alias(moment) for moment in MOMENTS))
        .selectExpr("*", "xx - x * x / n AS spread_x", "yy - y * y / n AS spread_y")
        .filter("spread_x > 1e-12 * xx AND spread_y > 1e-12 * yy")
        .selectExpr(
            "year", "(xy - x * y / n) / sqrt(spread_x) / sqrt(spread_y) AS correlation"
        )
    )


@job
def rate_unemployment_correlation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute Pearson and Spearman correlations of county death rate and unemployment for each state and year."""
    return compute_correlations(
        county_suicide_rates(spark, data_dir, study), *MEASURES, by=["state", "year"]
    )


@job
def bootstrap_correlation_interval(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Bootstrap a confidence interval for each year's nationwide correlation, accounting for clustering by state."""
    return bootstrap_correlation(
        county_suicide_rates(spark, data_dir, study), *MEASURES
    )
