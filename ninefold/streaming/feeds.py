"""Helpers for reading streaming sources and running streaming queries.

Each stream keeps its checkpoint in the store that it writes to. When restarted on the same store, it
resumes from that checkpoint.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ninefold.sources.store import Store

COUNTY_DEATHS_SCHEMA = (
    "state string, county string, county_code string, data_year int, injury_intent string, "
    "deaths string, population string"
)
REVISIONS_SCHEMA = (
    "revision_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, change_kind string, "
    + COUNTY_DEATHS_SCHEMA
)


class TableBackedStream(Protocol):
    """A stream and the sink table that it maintains."""

    def writer(self) -> DataStreamWriter:
        """Return a writer that starts the stream or resumes it from its checkpoint."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def create_checkpointed_writer(
    df: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Create a stream writer that keeps its checkpoint under ``name`` in the store."""
    return df.writeStream.option("checkpointLocation", f"{store.root}/_progress/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Call ``writer.start()`` instead to keep running."""
    writer.trigger(availableNow=True).start().awaitTermination()
