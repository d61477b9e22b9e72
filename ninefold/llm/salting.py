"""Salted joins and rankings for skewed keys.

Each key is spread over as many salt values as there are shuffle partitions. Only the (key, salt) pairs
present in the data are generated, so rare keys add no overhead and the same plan works at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ninefold.runtime import checkpoint


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)))


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to a ``lookup`` table that has one row per ``key``.

    The salt is a hash of the ``spread_by`` columns, so rows with the same key must differ in those columns.
    """
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


class SaltedRanking:
    """Assigns consecutive ranks from 0 within each ``key``, ordered by a hash of ``order`` and then by ``order``.

    ``counts`` holds the row ``count`` per key. The methods must be given the same ``rows`` as the
    constructor, though columns other than ``key`` and ``order`` may differ.
    """

    def __init__(self, rows: DataFrame, key: str, order: Sequence[str]) -> None:
        self._key, self._order = key, order
        salt_counts = checkpoint(_with_salt(rows, order).groupBy(key, "_salt").count())
        rank_offset = F.sum("count").over(
            Window.partitionBy(key).orderBy("_salt")
        ) - F.col("count")
        self._salts = salt_counts.withColumn("rank", rank_offset)
        self.counts = salt_counts.groupBy(key).agg(F.sum("count").alias("count"))

    def with_rank(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``rank``, using a single shuffle without skew."""
        partition_cols = [self._key, "_salt"]
        with_offsets = _with_salt(rows, self._order).join(
            self._salts.drop("count").hint("shuffle_hash"), partition_cols
        )
        rank_within_salt = (
            F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*self._order)
            )
            - 1
        )
        return with_offsets.withColumn("rank", F.col("rank") + rank_within_salt).drop(
            "_salt"
        )

    def with_may_reach(self, rows: DataFrame, limits: DataFrame) -> DataFrame:
        """Add ``may_reach``: whether any row with the same key and salt has a rank of at least the key's ``limit``.

        ``rows`` is not shuffled. ``limits`` is broadcast, so its number of keys must be bounded.
        """
        salts_over_limit = self._salts.join(F.broadcast(limits), self._key).filter(
            "rank + count > limit"
        )
        first_salts = salts_over_limit.groupBy(self._key).agg(
            F.min("_salt").alias("_first_salt")
        )
        joined = _with_salt(rows, self._order).join(
            F.broadcast(first_salts), self._key, "left"
        )
        return joined.withColumn(
            "may_reach", F.expr("(_salt >= _first_salt) IS TRUE")
        ).drop("_salt", "_first_salt")
