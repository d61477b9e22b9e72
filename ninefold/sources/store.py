"""Manage an output folder of plain partitioned Parquet tables.

Each table has a marker file, ``_schemas/<table>``, that holds either the write in progress or the
table's schema. This ensures that partial output is never read, empty tables keep their schema, and
folders that this library did not create are never overwritten.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ninefold.runtime import new_work_dir
from ninefold.sources import files

log = logging.getLogger(__name__)

Partition = tuple[int | str, ...]

_FULL_OVERWRITE = "replacing all rows"
_RETIRED = "retired"


class IncompleteTableError(RuntimeError):
    """The table was never written, or its last write did not finish."""


class Store:
    """A collection of tables under ``root``, which defaults to a new folder in the shared work directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_work_dir(spark)

    def table(
        self, name: str, *partition_by: str, file_format: str = "parquet"
    ) -> Table:
        """Return a handle to a table, which may not exist yet. Only writers need to specify the partition columns."""
        return Table(self, name, partition_by, file_format)

    def table_names(self) -> list[str]:
        """List the fully or partially written tables, excluding retired ones."""
        names = files.list_names(self.spark, f"{self.root}/_schemas")
        return [
            name
            for name in names
            if files.read_text(self.spark, f"{self.root}/_schemas/{name}") != _RETIRED
        ]

    def write_years(
        self, name: str, df: DataFrame, years: Iterable[int], year_col: str = "year"
    ) -> DataFrame:
        """Overwrite a table with ``df``, partitioned by year, and read it back."""
        return self.table(name, year_col).write(df, [(year,) for year in years])

    @contextmanager
    def new_export(self, name: str) -> Iterator[str]:
        """Yield the next versioned export folder under ``name``, and write ``_SUCCESS`` when the block completes.

        Previous exports are left unchanged because map projects and web pages reference their files by name.
        """
        versions = [
            int(entry)
            for entry in files.list_names(self.spark, f"{self.root}/{name}")
            if entry.isdecimal()
        ]
        export_dir = f"{self.root}/{name}/{max(versions, default=0) + 1:04d}"
        yield export_dir
        files.write_text(self.spark, f"{export_dir}/_SUCCESS", "")
        log.info("exported to %s", export_dir)


class Table:
    """A single table in a `Store`."""

    def __init__(
        self, store: Store, name: str, partition_by: Sequence[str], file_format: str
    ) -> None:
        self.spark = store.spark
        self.name = name
        self.path = f"{store.root}/{name}"
        self.partition_by = list(partition_by)
        self._root = store.root
        self._file_format = file_format
        self._schema_file = f"{store.root}/_schemas/{name}"

    def exists(self) -> bool:
        """Return whether a write has ever started."""
        return files.exists(self.spark, self._schema_file)

    def is_complete(self) -> bool:
        """Return whether the last write finished."""
        try:
            self.schema()
        except IncompleteTableError:
            return False
        return True

    def schema(self) -> StructType:
        """Return the schema of the last write. Raises `IncompleteTableError` unless the table is complete."""
        try:
            return StructType.fromJson(
                json.loads(files.read_text(self.spark, self._schema_file) or "")
            )
        except json.JSONDecodeError:
            raise IncompleteTableError(
                f"{self.path} is missing, retired or only partly written"
            ) from None

    def read(self) -> DataFrame:
        """Read the whole table, preserving the column order it was written with."""
        return self._scan(self.schema())

    def read_partition(self, partition: Partition) -> DataFrame:
        """Read one partition without listing the others. The result excludes the partition columns."""
        schema = StructType(
            [field for field in self.schema() if field.name not in self.partition_by]
        )
        return self.spark.read.load(
            self.partition_folder(partition), self._file_format, schema
        )

    def partition_names(self) -> list[str]:
        """List the values of the first partition column, parsed from the folder names."""
        prefix = f"{self.partition_by[0]}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partition_folder(self, partition: Partition) -> str:
        """Return the path of a partition's folder."""
        return "/".join(
            [
                self.path,
                *(
                    f"{column}={value}"
                    for column, value in zip(self.partition_by, partition)
                ),
            ]
        )

    def mark_incomplete(self, operation: str = _FULL_OVERWRITE) -> None:
        """Mark the table as unreadable until ``operation`` has finished.

        Recovering from an interrupted operation requires either retrying it or a full overwrite.
        """
        marker = files.read_text(self.spark, self._schema_file)
        if marker is None and files.exists(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} was not written by this library and is left alone"
            )
        if (
            marker
            and operation not in (marker, _FULL_OVERWRITE)
            and not self.is_complete()
        ):
            raise IncompleteTableError(
                f"{self.path} was interrupted while {marker}; repeat that first"
            )
        files.write_text(self.spark, self._schema_file, operation)

    def retire(self) -> None:
        """Soft-delete a stale table if it exists: it is no longer listed or readable, but its files are kept."""
        if self.exists():
            files.write_text(self.spark, self._schema_file, _RETIRED)
            files.write_text(
                self.spark,
                f"{self.path}/_RETIRED",
                "This table is out of date and may be deleted.\n",
            )
            log.warning("%s is out of date and was retired", self.path)

    def write(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> DataFrame:
        """Overwrite the whole table and read it back. The given partitions are readable even if empty."""
        with self._writing(_FULL_OVERWRITE, df.schema):
            self._writer(df).option("partitionOverwriteMode", "static").save(
                self.path, mode="overwrite"
            )
            for partition in partitions:
                if not files.exists(self.spark, self.partition_folder(partition)):
                    self._write_empty(df, partition)
        return self._scan(df.schema)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions untouched."""
        partitions = set(partitions)
        observation = Observation()
        observed_df = df.observe(
            observation, F.collect_set(F.struct(*self.partition_by)).alias("filled")
        )
        with self._writing(f"replacing partitions {sorted(partitions)}", df.schema):
            self._writer(observed_df).option("partitionOverwriteMode", "dynamic").save(
                self.path, mode="overwrite"
            )
            # Dynamic overwrite skips partitions that received no rows, which would leave stale data in them.
            for partition in partitions - {
                tuple(written) for written in observation.get["filled"]
            }:
                self._write_empty(df, partition)

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: retrying an interrupted append may write duplicates."""
        with self._writing("appending", df.schema):
            self._writer(df).save(self.path, mode="append")

    def register(self, namespace: str) -> str:
        """Register the table in the Spark catalog and return its qualified name."""
        qualified_name = f"{namespace}.{self.name}"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in self.schema()
        )
        sql_params = {
            "namespace": namespace,
            "qualified": qualified_name,
            "root": self._root,
            "path": self.path,
        }
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :root",
            sql_params,
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:qualified) ({columns_ddl}) "
            f"USING {self._file_format} {partition_clause} LOCATION :path",
            sql_params,
        )
        if self.partition_by:
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(:qualified) SYNC PARTITIONS", sql_params
            )
        self.spark.catalog.refreshTable(qualified_name)
        return qualified_name

    @contextmanager
    def _writing(self, operation: str, schema: StructType) -> Iterator[None]:
        self.mark_incomplete(operation)
        yield
        files.write_text(self.spark, self._schema_file, schema.json())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self._file_format).partitionBy(*self.partition_by)

    def _scan(self, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .format(self._file_format)
            .load(self.path)
            .selectExpr(*schema.names)
        )

    def _write_empty(self, df: DataFrame, partition: Partition) -> None:
        empty_df = df.drop(*self.partition_by).limit(0)
        empty_df.write.save(
            self.partition_folder(partition), self._file_format, mode="overwrite"
        )
