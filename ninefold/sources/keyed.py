"""A merge-on-read table with upserts by key, whose cost scales with the update size rather than the table size.

Each upsert appends a folder with the new rows and tombstones for the keys they replace, and readers take each key
from its newest folder. Folders are compacted when the newer ones together reach half the size of an older one, so
their number stays logarithmic. A small version file, written last, commits the list of active folders: the table
stays readable during an upsert, and an interrupted upsert leaves it unchanged. Folders are immutable and never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ninefold.operators.panel import union_by_name
from ninefold.operators.skew import broadcast_if_small, prepare_for_skew_join
from ninefold.runtime import checkpoint_with_metric, row_count
from ninefold.sources import files
from ninefold.sources.store import IncompleteTableError, Store

_REPLACED_KEY_FLAG = "_is_replaced_key"
_MAX_FILTER_VALUES = 1000


class _FolderStats(NamedTuple):
    name: str
    rows: int


class KeyedTable:
    """A table with any number of rows per ``key``. Rows with a null key column are never replaced.

    Files are range-partitioned on ``cluster_by``, so filters on that column can skip most of them.
    """

    def __init__(
        self, store: Store, name: str, key: Sequence[str], cluster_by: str | None = None
    ) -> None:
        self.key = list(key)
        self._spark = store.spark
        self._path = f"{store.root}/{name}"
        self._cluster_by = cluster_by

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        with suppress(IncompleteTableError):
            return bool(self._version())
        return False

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later updates."""
        return self._resolve(*self._version())

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._commit([self._write(df)], df.schema)

    def replace(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace all rows for the keys in ``keys_df`` with ``updates_df``. This operation is idempotent."""
        folders, schema = self._version()
        tail_folders = [
            self._write(updates_df.select(*schema.names), keys_df.select(*self.key))
        ]
        if not tail_folders[0].rows:
            return
        while (
            folders
            and sum(folder.rows for folder in tail_folders) >= folders[-1].rows / 2
        ):
            tail_folders.insert(0, folders.pop())
        if len(tail_folders) > 1:
            tail_folders = self._merge(tail_folders, schema, has_older=bool(folders))
        self._commit(folders + tail_folders, schema)

    def _merge(
        self, folders: Sequence[_FolderStats], schema: StructType, has_older: bool
    ) -> list[_FolderStats]:
        """Compact ``folders`` into one. If few older rows are still live, rewrite only those and keep the newest folder."""
        group_cols = [*self.key, "_age"]
        older_df = self._scan(folders, schema).filter(
            f"NOT {_REPLACED_KEY_FLAG} AND _age > 0"
        )
        key_counts_df = older_df.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
        live_keys_df, live_row_count = checkpoint_with_metric(
            self._current(key_counts_df, folders, schema),
            F.expr("zeroifnull(sum(_rows))"),
        )
        if live_row_count < folders[-1].rows / 2:
            lookup_df = broadcast_if_small(
                live_keys_df.select(F.struct(*group_cols).alias("_left")),
                row_count(live_keys_df),
            )
            live_df = older_df.join(
                lookup_df, F.struct(*group_cols) == F.col("_left"), "left_semi"
            ).select(*schema.names)
            compacted_folders = folders[:-1]
            retained_folders = folders[-1:]
        else:
            live_df = self._resolve(folders, schema)
            compacted_folders = folders
            retained_folders = []
        tombstones_df = (
            self._replaced_keys(compacted_folders, schema).drop("_age")
            if has_older
            else None
        )
        return [self._write(live_df, tombstones_df), *retained_folders]

    def _resolve(
        self, folders: Sequence[_FolderStats], schema: StructType
    ) -> DataFrame:
        df = self._scan(folders, schema).filter(f"NOT {_REPLACED_KEY_FLAG}")
        if len(folders) > 1:
            df = union_by_name(
                [
                    df.filter("_age = 0"),
                    self._current(df.filter("_age > 0"), folders, schema),
                ]
            )
        return df.select(*schema.names)

    def _current(
        self, df: DataFrame, folders: Sequence[_FolderStats], schema: StructType
    ) -> DataFrame:
        """Drop rows superseded by a newer folder. Small tombstone sets are broadcast to avoid shuffling ``df``."""
        tombstones_df = self._replaced_keys(folders[1:], schema).toDF(
            *(f"_new_{name}" for name in (*self.key, "_age"))
        )
        is_superseded = " AND ".join(
            [*(f"{name} = _new_{name}" for name in self.key), "_age > _new__age"]
        )
        return df.join(
            broadcast_if_small(
                prepare_for_skew_join(tombstones_df), tombstones_df.count()
            ),
            F.expr(is_superseded),
            "left_anti",
        )

    def _replaced_keys(
        self, folders: Sequence[_FolderStats], schema: StructType
    ) -> DataFrame:
        return (
            self._scan(folders, schema)
            .filter(_REPLACED_KEY_FLAG)
            .groupBy(*self.key)
            .agg(F.min("_age").alias("_age"))
        )

    def _scan(self, folders: Sequence[_FolderStats], schema: StructType) -> DataFrame:
        """Read and union ``folders``, adding an ``_age`` column with the number of newer folders."""
        reader = self._spark.read.schema(
            StructType(list(schema)).add(_REPLACED_KEY_FLAG, "boolean")
        )
        folders_by_age = enumerate(reversed(folders))
        return union_by_name(
            [
                reader.parquet(f"{self._path}/{name}").withColumn("_age", F.lit(age))
                for age, (name, _) in folders_by_age
            ]
        )

    def _write(
        self, df: DataFrame, tombstones_df: DataFrame | None = None
    ) -> _FolderStats:
        output_df = df.withColumn(_REPLACED_KEY_FLAG, F.lit(False))
        if tombstones_df is not None:
            output_df = union_by_name(
                [output_df, tombstones_df.withColumn(_REPLACED_KEY_FLAG, F.lit(True))]
            )
        if self._cluster_by:
            output_df = cluster_by_range(output_df, self._cluster_by)
        name = f"rows-{uuid.uuid4().hex}"
        observation = Observation()
        output_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self._path}/{name}"
        )
        return _FolderStats(name, observation.get["rows"])

    def _version(self) -> tuple[list[_FolderStats], StructType]:
        for name in reversed(files.list_names(self._spark, f"{self._path}/_versions")):
            # Skip partially written version files.
            with suppress(json.JSONDecodeError):
                manifest = json.loads(
                    files.read_text(self._spark, f"{self._path}/_versions/{name}")
                )
                return [
                    _FolderStats(*folder) for folder in manifest["folders"]
                ], StructType.fromJson(manifest["schema"])
        raise IncompleteTableError(f"{self._path} has never been written")

    def _commit(self, folders: Sequence[_FolderStats], schema: StructType) -> None:
        next_version = (
            max(
                map(int, files.list_names(self._spark, f"{self._path}/_versions")),
                default=0,
            )
            + 1
        )
        manifest = json.dumps({"folders": folders, "schema": schema.jsonValue()})
        files.write_text(
            self._spark, f"{self._path}/_versions/{next_version:010d}", manifest
        )


def cluster_by_range(df: DataFrame, column: str) -> DataFrame:
    """Range-partition and sort by ``column``, then by a row hash so that a skewed value can span multiple files."""
    return df.orderBy(column, F.hash(*df.columns))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a key in ``keys_df``, which should be checkpointed.

    If the first key column has few distinct values, they are also pushed down to skip files (see `cluster_by_range`).
    """
    filter_values = [
        value
        for (value,) in keys_df.select(keys_df.columns[0])
        .distinct()
        .take(_MAX_FILTER_VALUES + 1)
    ]
    if len(filter_values) <= _MAX_FILTER_VALUES:
        df = df.filter(F.col(keys_df.columns[0]).isin(filter_values))
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi").select(
        *df.columns
    )
