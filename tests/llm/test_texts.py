"""Tests that texts are passed to Python intact, in size-limited Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from ninefold.llm.texts import (
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    iter_text_slices,
)

MEGABYTE = 1 << 20


def test_slice_ends_with_text_that_reaches_size_limit():
    texts = pa.array(
        ["a" * size for size in (MEGABYTE, MEGABYTE + 1, 0, 5 * MEGABYTE, 1)]
    )
    assert list(iter_text_slices(texts)) == [slice(0, 2), slice(2, 4), slice(4, 5)]


def test_long_texts_are_sent_in_small_arrow_batches(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(20, numPartitions=1).select(F.repeat(F.lit("a"), MEGABYTE))
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    assert [row.rows for row in batch_sizes_df.collect()] == [2] * 10


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
