"""Append-only streams that clean incoming rows and write them to a table.

These streams are stateless. Spark's file sink records each micro-batch's files in a metadata log, which
gives exactly-once output even when a batch is interrupted and retried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ninefold.ingest.extracts import parse_death_rows
from ninefold.plans import counties
from ninefold.sources.store import Store
from ninefold.streaming.feeds import create_checkpointed_writer
from ninefold.study import DEFAULT_STUDY, Study


@dataclass(frozen=True)
class AppendingStream:
    """A stream that appends ``rows`` to the table ``name``."""

    rows: DataFrame
    store: Store
    name: str
    partition_by: tuple[str, ...] = ()

    def writer(self) -> DataStreamWriter:
        """Return a writer that starts the stream or resumes it from its checkpoint."""
        writer = (
            create_checkpointed_writer(self.rows, self.store, self.name)
            .format("parquet")
            .option("path", self._path)
        )
        return writer.partitionBy(*self.partition_by)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return (
            self.store.spark.read.schema(self.rows.schema)
            .parquet(self._path)
            .select(*self.rows.columns)
        )

    @property
    def _path(self) -> str:
        return f"{self.store.root}/{self.name}"


def build_deaths_ingest_stream(raw_files: DataFrame, store: Store) -> AppendingStream:
    """Ingest the deaths files from a file stream. Invalid files yield no rows and do not fail the stream."""
    return AppendingStream(parse_death_rows(raw_files), store, "streamed_deaths")


def build_county_rates_stream(
    raw_deaths: DataFrame,
    raw_unemployment: DataFrame,
    store: Store,
    study: Study = DEFAULT_STUDY,
) -> AppendingStream:
    """Join streaming raw county deaths to the static unemployment table and store the rates partitioned by year."""
    rates = counties.compute_death_rates(
        counties.stage_deaths(raw_deaths), raw_unemployment, study
    )
    return AppendingStream(rates, store, "streamed_county_rates", ("year",))
