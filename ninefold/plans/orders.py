"""Apply the bivariate classification to non-health data: urgent and pending orders by nation and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.measures import percent
from ninefold.jobs import job
from ninefold.operators.classify import with_bivariate_class
from ninefold.sources.tables import read_sources


def build_order_panel(
    orders: DataFrame, customer: DataFrame, nation: DataFrame, years: range
) -> DataFrame:
    """Aggregate orders by nation and year.

    All orders form the population, urgent orders are the events, and the pending share is the indicator.
    """
    order_date = F.col("o_orderdate")
    return (
        orders.filter(
            (order_date >= f"{years.start}-01-01")
            & (order_date < f"{years.stop}-01-01")
        )
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .groupBy(F.col("n_name").alias("area"), F.year(order_date).alias("year"))
        .agg(
            F.count("*").alias("population"),
            F.count_if(F.col("o_orderpriority") == "1-URGENT").alias("event_count"),
            F.count_if(F.col("o_orderstatus") == "P").alias("pending"),
        )
        .withColumn("rate_percent", percent("event_count", "population"))
        .withColumn("indicator_percent", percent("pending", "population"))
        .withColumn("ratio_percent", percent("rate_percent", "indicator_percent"))
        .drop("pending")
    )


@job
def order_panel_classes(
    spark: SparkSession, data_dir: str, first_year: int = 1996, last_year: int = 2000
) -> DataFrame:
    """Assign each nation one of nine classes per year, based on its shares of pending and urgent orders."""
    sources = read_sources(spark, data_dir, "orders", "customer", "nation")
    panel_df = build_order_panel(**sources, years=range(first_year, last_year + 1))
    return with_bivariate_class(
        panel_df, "indicator_percent", "rate_percent", by=["year"], ties=["area"]
    )
