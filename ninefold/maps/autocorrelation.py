"""Global (Moran's I) and local (Getis-Ord Gi*) spatial autocorrelation of county measures.

Features with the same shape, and shapes that share the same high-degree points (a ``crowd_id``), are aggregated
before the join. Pairs within these groups are therefore counted without being materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.measures import Z_95, snap_to_zero, has_multiple_values
from ninefold.jobs import job
from ninefold.maps.neighbors import with_shape_ids
from ninefold.operators.adjacency import find_shape_contacts, touching_units
from ninefold.operators.skew import broadcast_if_small, prepare_for_skew_join
from ninefold.plans import counties
from ninefold.plans.counties import MEASURES
from ninefold.runtime import checkpoint, run_concurrently
from ninefold.sources.layouts import COUNTY_LAYER_SOURCES
from ninefold.sources.tables import read_sources
from ninefold.study import DEFAULT_STUDY, Study

# A map shows one measure in one year, so a study has at most 200 maps.
_MAP_KEY = ["year", "measure"]


def morans_i(features: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute Moran's I for each map.

    ``features`` has ``year, measure, shape_id, crowd_id, value``; ``adjacency`` holds the pairs from `touching_units`.
    """
    map_stats = _compute_map_stats(features)
    shape_sums = _aggregate_by_shape(_with_deviation(features, map_stats))
    pair_stats = (
        adjacency.join(shape_sums.toDF("shape_a", "sums_a"), "shape_a")
        .join(shape_sums.toDF("shape_b", "sums_b"), "shape_b")
        .selectExpr(
            "shape_a = shape_b AS is_copy", "explode(sums_a) AS (key, a)", "sums_b"
        )
        .selectExpr("key.*", "is_copy", "a", "try_element_at(sums_b, key) AS b")
        .groupBy(*_MAP_KEY)
        .agg(
            F.expr("sum(if(is_copy, a.n * (a.n - 1) div 2, a.n * b.n)) AS pair_count"),
            F.expr(
                "sum(if(is_copy, (a.sum * a.sum - a.squares) / 2, a.sum * b.sum)) AS products"
            ),
        )
    )
    statistic = F.try_divide("products", F.col("pair_count") * F.col("variance"))
    return map_stats.join(pair_stats, _MAP_KEY, "left").select(
        *_MAP_KEY,
        "feature_count",
        F.zeroifnull("pair_count").alias("pair_count"),
        snap_to_zero(statistic, 1e-9).alias("morans_i"),
    )


def compute_hot_spots(features: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute a z-score for the sum over each feature and its neighbours, and label hot and cold spots.

    ``z_score`` is the Gi* statistic (Ord and Getis, 1995), snapped to 0 within 1e-9 of zero. It is null for a
    map with no variance, and for a feature adjacent to all others. ``spot`` marks significance at the 5% level,
    with no correction for multiple testing.
    """
    deviations = _with_deviation(features, _compute_map_stats(features))
    reversed_pairs = adjacency.filter("shape_a != shape_b").select("shape_b", "shape_a")
    neighborhood_sums = (
        adjacency.selectExpr("shape_a AS shape_id", "shape_b AS near")
        .union(reversed_pairs)
        .join(_aggregate_by_shape(deviations).toDF("near", "sums"), "near")
        .selectExpr("shape_id", "explode(sums) AS (key, sums)")
        .select("shape_id", "key.*", "sums.*")
        .groupBy("shape_id", *_MAP_KEY)
        .agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    )
    std_error = F.expr(
        "sqrt(variance * size * try_divide(feature_count - size, feature_count - 1))"
    )
    spot_label = F.when(F.col("z_score") >= Z_95, "hot").when(
        F.col("z_score") <= -Z_95, "cold"
    )
    # A feature without a usable boundary has only itself in its neighbourhood.
    return (
        deviations.withColumn("shape_id", F.explode_outer(_adjacency_ids()))
        .join(prepare_for_skew_join(neighborhood_sums), ["shape_id", *_MAP_KEY], "left")
        .groupBy(
            *_MAP_KEY, "ogc_fid", "value", "deviation", "variance", "feature_count"
        )
        .agg(
            F.expr("nvl(sum(n), 1) AS size"),
            F.expr("nvl(sum(sum), deviation) AS excess"),
        )
        .withColumn("z_score", snap_to_zero(F.try_divide("excess", std_error), 1e-9))
        .selectExpr(
            *_MAP_KEY, "ogc_fid", "value", "size - 1 AS neighbor_count", "z_score"
        )
        .withColumn("spot", spot_label)
    )


def _adjacency_ids() -> Column:
    """Return the non-null keys that join a feature to the adjacency pairs."""
    return F.array_compact(F.array("shape_id", "crowd_id"))


def _compute_map_stats(features: DataFrame) -> DataFrame:
    return checkpoint(
        features.groupBy(*_MAP_KEY).agg(
            F.count("*").alias("feature_count"),
            F.avg("value").alias("mean"),
            F.when(has_multiple_values("value"), F.var_pop("value")).alias("variance"),
        )
    )


def _with_deviation(features: DataFrame, map_stats: DataFrame) -> DataFrame:
    return features.join(F.broadcast(map_stats), _MAP_KEY).withColumn(
        "deviation", F.col("value") - F.col("mean")
    )


def _aggregate_by_shape(deviations: DataFrame) -> DataFrame:
    """Return one row per shape or shape group, with the count, sum and sum of squares of its deviations per map."""
    sums_sql = "struct(count(*) AS n, sum(deviation) AS sum, sum(deviation * deviation) AS squares) AS sums"
    sums_by_map = F.map_from_entries(
        F.collect_list(F.struct(F.struct(*_MAP_KEY), "sums"))
    )
    exploded = deviations.withColumn("shape_id", F.explode(_adjacency_ids()))
    return checkpoint(
        exploded.groupBy("shape_id", *_MAP_KEY)
        .agg(F.expr(sums_sql))
        .groupBy("shape_id")
        .agg(sums_by_map)
    )


def _read_features_and_adjacency(
    spark: SparkSession, data_dir: str, study: Study
) -> tuple[DataFrame, DataFrame]:
    """Return the county features, with their maximum value per measure and year, and the adjacent shape pairs."""
    sources = read_sources(spark, data_dir, *COUNTY_LAYER_SOURCES)
    boundaries = sources["county_boundaries"]
    features = (
        with_shape_ids(counties.panel(sources, study), boundaries)
        .groupBy("ogc_fid", "shape_id", "year")
        .agg(*(F.max(measure).alias(measure) for measure in MEASURES))
        .unpivot(["ogc_fid", "shape_id", "year"], MEASURES, "measure", "value")
        .dropna(subset="value")
    )
    checkpointed_features, (adjacency, shape_groups) = run_concurrently(
        spark,
        lambda: checkpoint(features),
        lambda: touching_units(find_shape_contacts(boundaries)),
    )
    return (
        checkpointed_features.join(
            broadcast_if_small(shape_groups), "shape_id", "left"
        ),
        adjacency,
    )


@job
def spatial_autocorrelation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute Moran's I, the similarity of neighbouring counties, for each year and measure."""
    return morans_i(*_read_features_and_adjacency(spark, data_dir, study))


@job
def county_hot_spots(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the counties that, together with their neighbours, are significantly high or low in either measure."""
    return compute_hot_spots(*_read_features_and_adjacency(spark, data_dir, study))
