"""File and directory helpers for the Hadoop file systems configured in Spark."""

from __future__ import annotations

import re
from contextlib import closing
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from ninefold.runtime import register_pickle_by_value
from ninefold.sources import task_files
from ninefold.sources.task_files import FileGenerator, one_file_per_row

register_pickle_by_value(task_files)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute URI that ``pyarrow.fs`` can resolve on executors."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        r"\As3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_from_tasks(
    rows: DataFrame, folder: str, make_files: FileGenerator = one_file_per_row
) -> int:
    """Write each partition's rows as files under ``folder`` from the executors, and return the file count."""
    write_partition = partial(
        task_files.write_files,
        folder_uri=to_arrow_uri(rows.sparkSession, folder),
        make_files=make_files,
    )
    return rows.mapInArrow(write_partition, "name string").count()
