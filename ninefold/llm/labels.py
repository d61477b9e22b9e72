"""Holdout splits and bounded-size training samples of labelled documents."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ninefold.runtime import checkpoint, row_count


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id, label`` row per document whose ``label_col`` is 0 or 1, dropping conflicting labels."""
    parsed_df = labels_df.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    )
    label_ranges_df = (
        parsed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
    )
    return label_ranges_df.filter("label = highest").drop("highest")


def sample_by_hash(df: DataFrame, key_cols: Sequence[str], limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows: those with the lowest hash of ``key_cols``."""
    total_rows = row_count(df)
    if total_rows <= limit:
        return df
    key_hash = F.xxhash64(*key_cols)
    # Pre-filter by hash so that each partition does not send its own top ``limit`` rows to a single task.
    fraction = (limit + 6 * math.sqrt(limit) + 20) / total_rows
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *key_cols)
        .limit(limit)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``text, label`` for at most ``limit`` sampled labels. The sample is broadcast to avoid shuffling text."""
    sample_df = sample_by_hash(
        checkpoint(get_valid_labels(labels_df, label_col)), ["doc_id"], limit
    )
    return (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .drop("doc_id")
    )
