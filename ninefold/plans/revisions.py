"""Apply revisions to the county death records and update the affected classes.

A record is keyed by county code, year and intent. Its latest revision either upserts or withdraws
it. Precedence depends only on the revisions themselves, so applying them is idempotent and
independent of arrival order and batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.jobs import job
from ninefold.operators.panel import union_by_name
from ninefold.operators.skew import broadcast_if_small, prepare_for_skew_join
from ninefold.plans import counties
from ninefold.runtime import checkpoint, run_concurrently
from ninefold.sources.keyed import KeyedTable, filter_by_keys
from ninefold.sources.layouts import COUNTY_METRIC_SOURCES
from ninefold.sources.store import Store
from ninefold.sources.tables import read_sources
from ninefold.study import DEFAULT_STUDY, Study

RECORD_KEY = ["geoid20", "year", "injury_intent"]
CLASS_GROUP_KEY = ["state", "year"]

# The latest issue time takes precedence; ties are broken by the highest revision ID.
REVISION_ORDER_COLUMNS = ["issued_at", "revision_id"]


def _rejection_reason() -> Column:
    is_known_kind = F.coalesce(
        F.col("change_kind").isin("set", "withdraw"), F.lit(False)
    )
    has_null_key = F.expr(" OR ".join(f"{column} IS NULL" for column in RECORD_KEY))
    return F.when(~is_known_kind, "unknown_change_kind").when(
        has_null_key, "incomplete_key"
    )


def get_accepted_revisions(feed_df: DataFrame) -> DataFrame:
    """Return the valid revisions, cleaned with the same rules as the county deaths."""
    return counties.stage_deaths(
        feed_df, keep=[*REVISION_ORDER_COLUMNS, "change_kind"]
    ).filter(_rejection_reason().isNull())


def get_rejected_revisions(feed_df: DataFrame) -> DataFrame:
    """Return the invalid revisions with their raw values and a rejection ``reason``."""
    cleaned_df = counties.stage_deaths(
        feed_df.withColumn("delivered", F.struct("*")),
        keep=["change_kind", "delivered"],
    )
    return cleaned_df.select("delivered.*", _rejection_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest accepted revision for each record key, including withdrawals."""
    value_columns = [
        column for column in counties.STAGED_COLUMNS if column not in RECORD_KEY
    ]
    latest = F.max(
        F.struct(*REVISION_ORDER_COLUMNS, "change_kind", *value_columns)
    ).alias("latest")
    return revisions_df.groupBy(*RECORD_KEY).agg(latest).select(*RECORD_KEY, "latest.*")


def get_active_records(records_df: DataFrame) -> DataFrame:
    """Drop withdrawals from the base rows and latest revisions, keeping the staged columns and ``revision_id``."""
    return records_df.filter("change_kind IS DISTINCT FROM 'withdraw'").select(
        *counties.STAGED_COLUMNS, "revision_id"
    )


def apply_revisions(staged_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Apply accepted revisions to the staged rows, adding the latest ``revision_id`` (null for unrevised rows)."""
    revised_keys_df = prepare_for_skew_join(revisions_df.select(*RECORD_KEY).distinct())
    return get_active_records(
        union_by_name(
            [
                staged_df.join(revised_keys_df, RECORD_KEY, "left_anti"),
                get_latest_revisions(revisions_df),
            ]
        )
    )


def find_affected_groups(staged_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return the (state, year) groups whose classes the accepted revisions may change.

    A revision can move a record to another state, so the record's previous state is included too.
    """
    replaced_df = staged_df.join(
        revisions_df.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi"
    )
    return (
        union_by_name([replaced_df, revisions_df])
        .select(*CLASS_GROUP_KEY)
        .dropna()
        .distinct()
    )


def filter_to_groups(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Filter rows to the (state, year) groups in ``groups_df``, a checkpointed result of `find_affected_groups`."""
    return df.join(broadcast_if_small(groups_df), CLASS_GROUP_KEY, "left_semi")


def diff_classes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the county-years whose class changed. Duplicate county-years are compared by their lowest class."""
    key_columns = [*counties.COUNTY_KEY, "year"]
    snapshots = {"bimode_before": before_df, "bimode_after": after_df}
    combined_df = union_by_name(
        [
            df.select(*key_columns, F.col("bimode").alias(name))
            for name, df in snapshots.items()
        ]
    )
    classes_df = combined_df.groupBy(*key_columns).agg(
        *(F.min(name).alias(name) for name in snapshots)
    )
    outcome = (
        F.when(F.isnull("bimode_before"), "added")
        .when(F.isnull("bimode_after"), "removed")
        .otherwise("moved")
    )
    return classes_df.filter(~F.equal_null(*snapshots)).withColumn("outcome", outcome)


class RevisedDeaths:
    """A county deaths table that supports merging revisions.

    Each key stores either its base rows or its latest revision, with withdrawals kept as tombstones. This is
    enough to resolve late-arriving or duplicate revisions, so any interrupted step can safely be retried.
    """

    def __init__(self, store: Store) -> None:
        self.figures = KeyedTable(
            store, "county_deaths_merged", RECORD_KEY, cluster_by="geoid20"
        )
        self._quarantine = store.table("revision_quarantine")

    def load(self, staged_df: DataFrame) -> None:
        """Load the base rows, preserving any previously merged revisions."""
        revision_schema = {
            "issued_at": "timestamp_ntz",
            "revision_id": "bigint",
            "change_kind": "string",
        }
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in revision_schema.items()
        ]
        records_df = staged_df.selectExpr(*counties.STAGED_COLUMNS, *null_exprs)
        if self.figures.exists():
            revised_df = self.figures.read().filter("change_kind IS NOT NULL")
            records_df = union_by_name(
                [revised_df, records_df.join(revised_df, RECORD_KEY, "left_anti")]
            )
        self.figures.rebuild(records_df)

    def screen(self, feed_df: DataFrame) -> DataFrame:
        """Append the feed's invalid revisions to the quarantine table and return the valid ones."""
        self._quarantine.append(get_rejected_revisions(feed_df))
        return get_accepted_revisions(feed_df)

    def resolve(self, revisions_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows for the accepted revisions' keys, and the latest revisions to replace them with."""
        existing_df = checkpoint(
            filter_by_keys(
                self.figures.read(),
                checkpoint(revisions_df.select(*RECORD_KEY).distinct()),
            )
        )
        return existing_df, checkpoint(
            get_latest_revisions(
                union_by_name(
                    [existing_df.filter("change_kind IS NOT NULL"), revisions_df]
                )
            )
        )

    def merge(self, feed_df: DataFrame) -> DataFrame:
        """Merge a revision feed into the table and return the active records."""
        _, latest_df = self.resolve(self.screen(feed_df))
        self.figures.replace(latest_df, latest_df)
        return get_active_records(self.figures.read())

    def quarantined(self) -> DataFrame:
        """Return the rejected revisions, deduplicated across deliveries."""
        return self._quarantine.read().distinct()


@job
def merge_county_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the county deaths, then upsert or withdraw records according to their latest revisions."""
    raw_df, feed_df = read_sources(
        spark, data_dir, "county_deaths", "county_death_revisions"
    ).values()
    deaths_table = RevisedDeaths(Store(spark, output))
    deaths_table.load(counties.stage_deaths(raw_df))
    return deaths_table.merge(feed_df)


@job
def reclassify_after_revisions(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Reclassify the (state, year) groups affected by revisions, update their stored classes, and return the diff.

    A county can change class without being revised itself, because revisions to other counties shift its rank.
    """
    raw_df, unemployment_df, feed_df = read_sources(
        spark, data_dir, *COUNTY_METRIC_SOURCES, "county_death_revisions"
    ).values()
    staged_df = counties.stage_study_deaths(raw_df, study)
    revisions_df = get_accepted_revisions(feed_df).filter(counties.is_in_study(study))
    classes_table = KeyedTable(
        Store(spark, output), "county_classes_revised", CLASS_GROUP_KEY
    )

    def classify(deaths_df: DataFrame) -> DataFrame:
        return counties.build_annual_classes(
            counties.compute_death_rates(deaths_df, unemployment_df, study), study
        )

    def reclassify_affected_groups() -> tuple[DataFrame, DataFrame]:
        groups_df = checkpoint(find_affected_groups(staged_df, revisions_df))
        return groups_df, checkpoint(
            classify(
                filter_to_groups(apply_revisions(staged_df, revisions_df), groups_df)
            )
        )

    _, (affected_groups_df, reclassified_df) = run_concurrently(
        spark,
        lambda: classes_table.rebuild(classify(staged_df)),
        reclassify_affected_groups,
    )
    diff_df = diff_classes(
        filter_to_groups(classes_table.read(), affected_groups_df), reclassified_df
    )
    classes_table.replace(affected_groups_df, reclassified_df)
    return diff_df
