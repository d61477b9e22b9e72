"""County trends across years: rate changes, class transitions, persistently high counties and class value ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ninefold.functions.classes import split_class_label
from ninefold.functions.measures import percent
from ninefold.jobs import job
from ninefold.operators.panel import with_next_year, compute_year_changes
from ninefold.plans import counties
from ninefold.plans.counties import COUNTY_KEY, MEASURES, county_suicide_rates
from ninefold.study import DEFAULT_STUDY, Study

HIGHEST_CLASS = "3.3"


def _read_classes(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return counties.classify_years(county_suicide_rates(spark, data_dir, study))


@job
def county_intent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deaths and death rates year over year, for every county, intent and year in the source."""
    rates_df = counties.read_staged_deaths(spark, data_dir).withColumn(
        "death_percent", percent("deaths", "population")
    )
    key_columns = [*COUNTY_KEY, "injury_intent"]
    return compute_year_changes(
        rates_df,
        key_columns,
        keep=["geoid20"],
        carry=["deaths"],
        subtract=["death_percent"],
    )


@job
def class_value_ranges(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the minimum and maximum value per state, year, measure and tertile, for labelling map legends."""
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            tile.alias("tile"),
            F.col(measure).alias("value"),
        )
        for measure, tile in zip(MEASURES, split_class_label("bimode"))
    ]
    values_df = _read_classes(spark, data_dir, study).select(
        "state", "year", F.inline(F.array(*measure_structs))
    )
    return values_df.groupBy("state", "year", "measure", "tile").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


@job
def class_transitions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count class transitions between consecutive years, with each transition's share of its starting class.

    Duplicates are pre-aggregated before the years are paired, so their counts are multiplied without row fan-out.
    """
    classes_df = _read_classes(spark, data_dir, study)
    counts_df = classes_df.groupBy(*COUNTY_KEY, "year", "bimode").agg(
        F.count("*").alias("copies")
    )
    transitions_df = (
        with_next_year(counts_df, COUNTY_KEY)
        .selectExpr(
            "year AS year_from",
            "bimode AS bimode_from",
            "later.bimode AS bimode_to",
            "copies * later.copies AS pairs",
        )
        .groupBy("year_from", "bimode_from", "bimode_to")
        .agg(F.sum("pairs").alias("pair_count"))
    )
    from_class_total = F.sum("pair_count").over(
        Window.partitionBy("year_from", "bimode_from")
    )
    return transitions_df.withColumn("share", F.col("pair_count") / from_class_total)


@job
def persistent_high_counties(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find runs of two or more consecutive years in which a county is in the top tertile of both measures."""
    classes_df = _read_classes(spark, data_dir, study)
    high_years_df = (
        classes_df.filter(F.col("bimode") == HIGHEST_CLASS)
        .select(*COUNTY_KEY, "year")
        .distinct()
    )
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    run_id = F.col("year") - F.row_number().over(
        Window.partitionBy(*COUNTY_KEY).orderBy("year")
    )
    runs_df = (
        high_years_df.withColumn("run", run_id)
        .groupBy(*COUNTY_KEY, "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("year_count"),
        )
    )
    return runs_df.filter(F.col("year_count") >= 2).drop("run")


@job
def top_rate_rises(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, top: int = 5
) -> DataFrame:
    """Return the ``top`` counties with the largest death rate increase in each state and year pair.

    A county with duplicate rows is ranked by its largest increase: the next year's maximum minus this year's minimum.
    """
    min_max_df = (
        county_suicide_rates(spark, data_dir, study)
        .groupBy(*COUNTY_KEY, "year")
        .agg(
            *(
                F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(
                    name
                )
                for name in MEASURES
            )
        )
    )
    diff_columns = ["suicide_percent_diff", "unemployment_percent_diff"]
    increases_df = (
        with_next_year(min_max_df, COUNTY_KEY)
        .selectExpr(
            *COUNTY_KEY,
            "year AS year_from",
            *(f"later.{m}.high - {m}.low AS {m}_diff" for m in MEASURES),
        )
        .filter(F.col("suicide_percent_diff") > 0)
    )
    # Spark applies the rank filter within each task before the shuffle, so large states stay cheap.
    rank_window = Window.partitionBy("state", "year_from").orderBy(
        F.desc("suicide_percent_diff"), "county"
    )
    ranked_df = increases_df.withColumn(
        "rise_rank", F.row_number().over(rank_window)
    ).filter(F.col("rise_rank") <= top)
    return ranked_df.select("state", "year_from", "rise_rank", "county", *diff_columns)
