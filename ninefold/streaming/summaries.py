"""Streaming aggregations of the revisions feed, kept in Spark's state store and upserted into tables.

Revisions may arrive arbitrarily late and must be deduplicated, so there is no watermark: the state keeps
one small entry per revision id and per summary row. The recommended settings use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ninefold.plans.revisions import (
    RECORD_KEY,
    REVISION_ORDER_COLUMNS,
    get_accepted_revisions,
)
from ninefold.runtime import checkpoint
from ninefold.sources.keyed import KeyedTable
from ninefold.sources.store import Store
from ninefold.streaming.feeds import create_checkpointed_writer

LATE_AFTER_HOURS = 168


class UpsertingStream:
    """A streaming aggregation that upserts its latest row per key into the table ``name``.

    Each batch writes only its changed rows, and replaying a batch is idempotent.
    """

    def __init__(
        self, summary: DataFrame, store: Store, name: str, key: Sequence[str]
    ) -> None:
        self._summary = summary
        self._store = store
        self._name = name
        self._table = KeyedTable(store, name, key)

    def writer(self) -> DataStreamWriter:
        """Return a writer that starts the stream or resumes it from its checkpoint."""
        return (
            create_checkpointed_writer(self._summary, self._store, self._name)
            .outputMode("update")
            .foreachBatch(self._upsert)
        )

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._table.read()

    def _upsert(self, updates: DataFrame, _batch_id: int) -> None:
        if self._table.exists():
            updates = checkpoint(updates)
            self._table.replace(updates, updates)
        else:
            self._table.rebuild(updates)


def latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the latest revision and distinct revision count per record key. Accepts batch or streaming input."""
    latest = F.max(
        F.struct(*REVISION_ORDER_COLUMNS, "change_kind", "deaths", "population")
    ).alias("winner")
    deduplicated = get_accepted_revisions(feed).dropDuplicates(["revision_id"])
    records = deduplicated.groupBy(*RECORD_KEY).agg(
        latest, F.count("*").alias("revision_count")
    )
    return records.select(*RECORD_KEY, "winner.*", "revision_count").drop("issued_at")


def revision_activity(feed: DataFrame) -> DataFrame:
    """Count distinct revisions, withdrawals and late arrivals per state and issue date, in batch or streaming mode."""
    return (
        feed.filter(F.col("state").isNotNull())
        .selectExpr(
            "revision_id",
            "state",
            "date(issued_at) AS issue_date",
            "change_kind = 'withdraw' AS is_withdrawal",
            f"received_at > issued_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
        )
        .dropDuplicates(["revision_id"])
        .groupBy("state", "issue_date")
        .agg(
            F.count("*").alias("revision_count"),
            F.count_if("is_withdrawal").alias("withdrawal_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )


def latest_revisions_stream(feed: DataFrame, store: Store) -> UpsertingStream:
    """Build a stream that upserts `latest_revisions` into the store."""
    return UpsertingStream(
        latest_revisions(feed), store, "latest_revisions", RECORD_KEY
    )


def revision_activity_stream(feed: DataFrame, store: Store) -> UpsertingStream:
    """Build a stream that upserts `revision_activity` into the store."""
    return UpsertingStream(
        revision_activity(feed), store, "revision_activity", ["state", "issue_date"]
    )
