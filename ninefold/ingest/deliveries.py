"""Read delivered CSV files and parse them into records.

A delivery is a DataFrame of ``file_path`` and ``file_text``. It may come from a table, a directory or
a stream: each file is parsed using its own header without a shuffle, so the same logic works for all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.functions.csv_text import split_fields, split_records
from ninefold.sources import files
from ninefold.sources.csv_records import decoded_path

VALID = "good"
HEADER = "header"
REPEATED_HEADER = "repeated_header"
SHORT_RECORD = "short_record"
LONG_RECORD = "long_record"


def read_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the files under ``input_dir``, with paths relative to it."""
    return _with_relative_path(
        spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True), input_dir
    )


def read_delivery_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read files as they arrive; the streaming equivalent of `read_delivery`."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_relative_path(
        reader.text(input_dir, wholetext=True, recursiveFileLookup=True), input_dir
    )


def _with_relative_path(df: DataFrame, base_dir: str) -> DataFrame:
    prefix_pattern = (
        rf"\A[^:/]+:(?://[^/]*)?/(?:[^/]+/){{{files.depth(df.sparkSession, base_dir)}}}"
    )
    relative_path = decoded_path(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    )
    return df.select(
        relative_path.alias("file_path"), F.col("value").alias("file_text")
    )


def parse_files(delivery: DataFrame) -> DataFrame:
    """Return one row per file with ``file_path``, raw ``records`` and ``header`` fields (null for an empty file)."""
    file_records = delivery.select(
        "file_path", split_records("file_text").alias("records")
    )
    return file_records.withColumn("header", split_fields(F.get("records", 0)))


def explode_records(parsed_files: DataFrame) -> DataFrame:
    """Explode `parse_files` output to one row per record, adding ``record_number, record_text, fields, verdict``.

    The header is record 0. An empty file produces one row in which these four columns are null.
    """
    records = parsed_files.select(
        "*", F.posexplode_outer("records").alias("record_number", "record_text")
    ).drop("records")
    record_status = F.expr(f"""CASE
            WHEN record_number = 0 THEN '{HEADER}'
            WHEN size(fields) < size(header) THEN '{SHORT_RECORD}'
            WHEN size(fields) > size(header) THEN '{LONG_RECORD}'
            WHEN fields = header THEN '{REPEATED_HEADER}'
            WHEN fields IS NOT NULL THEN '{VALID}'
        END""")
    return records.withColumn("fields", split_fields(F.col("record_text"))).withColumn(
        "verdict", record_status
    )


def good_records(parsed_files: DataFrame) -> DataFrame:
    """Return the file-level columns and ``fields`` of each data record whose field count matches its header."""
    # Filter via explode: predicate pushdown would re-evaluate the field split for each comparison.
    valid_fields = F.explode(
        F.when(F.col("verdict") == VALID, F.array("fields"))
    ).alias("fields")
    return explode_records(parsed_files).select(
        *parsed_files.drop("records").columns, valid_fields
    )
