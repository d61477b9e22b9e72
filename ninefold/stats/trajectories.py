"""Cluster counties by their unemployment and death rate trajectories over the study period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.classify import with_tiles
from ninefold.operators.kmeans import refine_clusters
from ninefold.plans.counties import COUNTY_KEY, MEASURES, county_suicide_rates
from ninefold.runtime import checkpoint
from ninefold.study import DEFAULT_STUDY, Study


def standardise_trajectories(rates: DataFrame, study: Study) -> DataFrame:
    """Pivot to one row per county, with a z-score per measure and year. Counties with missing values are dropped."""
    feature_aggs = {
        f"{measure}_{year}": F.expr(f"avg({measure}) FILTER (WHERE year = {year})")
        for measure in MEASURES
        for year in study.years
    }
    trajectories = rates.groupBy(*COUNTY_KEY).agg(
        *(mean.alias(name) for name, mean in feature_aggs.items())
    )
    complete_cases = checkpoint(trajectories.dropna(subset=list(feature_aggs)))
    # Scale each feature by its maximum absolute value so that squaring it cannot overflow.
    max_abs_values = complete_cases.select(
        *(F.max(F.abs(name)) for name in feature_aggs)
    ).first()
    scaled_features = {
        name: F.col(name) / (max_abs or 1.0)
        for name, max_abs in zip(feature_aggs, max_abs_values)
    }
    feature_stats = complete_cases.select(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in scaled_features.values()
        )
    )
    # Round off the last digits, which depend on the nondeterministic summation order across tasks.
    z_scores = [
        (
            (feature - float(f"{mean:.15e}")) / float(f"{stddev:.12e}")
            if has_variance
            else F.lit(0.0)
        ).alias(name)
        for (name, feature), (mean, stddev, has_variance) in zip(
            scaled_features.items(), feature_stats.first()
        )
    ]
    return complete_cases.select(*COUNTY_KEY, *z_scores)


def cluster_trajectories(rates: DataFrame, study: Study, clusters: int) -> DataFrame:
    """Run k-means on the output of `standardise_trajectories`, initialised from quantile bins of the feature sum."""
    points = standardise_trajectories(rates, study)
    feature_columns = points.drop(*COUNTY_KEY).columns
    points_with_level = points.selectExpr(
        "*", f"round({' + '.join(feature_columns)}, 9) AS level", "true AS nationwide"
    )
    initial_assignments = checkpoint(
        with_tiles(
            points_with_level, {"tile": "level"}, ["nationwide"], COUNTY_KEY, clusters
        )
    )
    return refine_clusters(
        initial_assignments, feature_columns, "tile", clusters
    ).select(*COUNTY_KEY, "cluster_id", "distance")


@job
def cluster_county_trajectories(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, clusters: int = 5
) -> DataFrame:
    """Cluster counties with similar unemployment and death rate trajectories."""
    return cluster_trajectories(
        county_suicide_rates(spark, data_dir, study), study, clusters
    )
