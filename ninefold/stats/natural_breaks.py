"""Natural breaks classification using one-dimensional k-means.

Values are first binned into blocks of similar values. A block whose values all share the same nearest
centroid is aggregated from its sum and count, so each iteration explodes only the few blocks that span
a class boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.measures import histogram_bin
from ninefold.jobs import job
from ninefold.operators.ranking import exact_quantiles
from ninefold.plans.counties import county_suicide_rates
from ninefold.runtime import checkpoint, create_small_df
from ninefold.study import DEFAULT_STUDY, Study

# Initialise each centroid at the median of its tercile.
_INITIAL_CENTROID_QUANTILES = {
    "low": Fraction(1, 6),
    "middle": Fraction(1, 2),
    "high": Fraction(5, 6),
}

_SCHEMA = "year int, tile int, centre double, row_count bigint, min_value double, max_value double"


def compute_natural_breaks(
    rates: DataFrame, value_column: str, max_iterations: int = 20
) -> DataFrame:
    """Cluster ``value_column`` into three classes per year.

    Each iteration collects at most three rows per year to the driver. Stops early once the centroids converge.
    """
    values = checkpoint(
        rates.select("year", F.col(value_column).alias("value")).dropna()
    )
    centroids = {
        year: initial
        for year, *initial in exact_quantiles(
            values, "value", ["year"], _INITIAL_CENTROID_QUANTILES
        ).collect()
    }
    blocks = checkpoint(_build_value_blocks(values))
    cluster_stats = {}
    for _ in range(max_iterations if centroids else 0):
        cluster_stats = {
            (year, tile): stats
            for year, tile, *stats in _aggregate_clusters(blocks, centroids).collect()
        }
        new_centroids = {
            year: [
                cluster_stats.get((year, tile), [centroid])[0]
                for tile, centroid in enumerate(previous, 1)
            ]
            for year, previous in centroids.items()
        }
        if new_centroids == centroids:
            break
        centroids = new_centroids
    rows = [
        (year, tile, *cluster_stats.get((year, tile), (centroid, 0, None, None)))
        for year in sorted(centroids)
        for tile, centroid in enumerate(centroids[year], 1)
    ]
    return create_small_df(rates.sparkSession, rows, _SCHEMA)


def _build_value_blocks(values: DataFrame) -> DataFrame:
    """Group values by year, bin and partition id. The partition id bounds block size when many values are equal."""
    return values.groupBy(
        "year", histogram_bin("value", width=0.02), F.spark_partition_id()
    ).agg(
        F.expr(
            "struct(count(*) AS size, sum(value) AS total, min(value) AS low, max(value) AS high) AS whole"
        ),
        F.expr("collect_list(value) AS members"),
    )


def _aggregate_clusters(
    blocks: DataFrame, centroids: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Assign values to their nearest centroid and return ``year, tile, mean, count, min, max`` per cluster."""
    centroids_by_year = F.create_map(
        *(
            F.lit(item)
            for year, year_centroids in centroids.items()
            for item in (year, list(year_centroids))
        )
    )
    singletons_sql = "transform(members, value -> struct(1L AS size, value AS total, value AS low, value AS high))"
    partials_sql = f"if({_nearest_centroid_sql('whole.low')} = {_nearest_centroid_sql('whole.high')}, array(whole), {singletons_sql})"
    # Clamp the mean so that identical values average to exactly that value; rounding error would otherwise break ties.
    mean_sql = "greatest(min(low), least(max(high), sum(total) / sum(size)))"
    return (
        blocks.withColumn("centres", centroids_by_year[F.col("year")])
        .selectExpr("year", "centres", f"inline({partials_sql})")
        .groupBy("year", F.expr(f"{_nearest_centroid_sql('low')} AS tile"))
        .agg(*map(F.expr, [mean_sql, "sum(size)", "min(low)", "max(high)"]))
    )


def _nearest_centroid_sql(value_column: str) -> str:
    """Return SQL for the 1-based index of the nearest centroid in ``centres``. Ties go to the lower index."""
    dist_1, dist_2, dist_3 = (
        f"abs({value_column} - centres[{index}])" for index in range(3)
    )
    return f"CASE WHEN {dist_1} <= least({dist_2}, {dist_3}) THEN 1 WHEN {dist_2} <= {dist_3} THEN 2 ELSE 3 END"


@job
def natural_break_classes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster county death rates into three natural breaks classes per year. Class sizes may differ."""
    return compute_natural_breaks(
        county_suicide_rates(spark, data_dir, study), "suicide_percent"
    )
