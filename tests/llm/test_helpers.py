"""Tests for the key salting, label and sampling helpers."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from ninefold.llm.labels import sample_by_hash, in_fold, get_valid_labels
from ninefold.llm.salting import SaltedRanking, salted_left_join
from ninefold.llm.texts import map_texts
from ninefold.runtime import create_small_df
from tests.support import assert_same_rows


def test_salted_rank_and_join_spread_hot_key_across_partitions(spark, tiny_tasks):
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, -1, id % 50) AS key")
    ranking = SaltedRanking(df, "key", ["id"])
    ranked_df = ranking.with_rank(df)
    counts_df = ranking.counts
    joined_pdf = (
        salted_left_join(ranked_df, counts_df, "key", ["id"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    for _, group in joined_pdf.groupby("key"):
        assert sorted(group["rank"]) == list(range(len(group))) and set(
            group["count"]
        ) == {len(group)}
    assert joined_pdf.task[joined_pdf.key == -1].nunique() > 2


def test_flags_rows_that_may_reach_rank_limit_before_ranking(spark):
    df = spark.range(900).selectExpr("id", "id % 3 AS key")
    ranking = SaltedRanking(df, "key", ["id"])
    limits_df = create_small_df(spark, [(0, 299), (1, 0)], "key long, limit long")
    ranked_pdf = ranking.with_rank(ranking.with_may_reach(df, limits_df)).toPandas()
    flagged_ranks = ranked_pdf[ranked_pdf.may_reach].groupby("key")["rank"].agg(set)
    assert list(flagged_ranks.index) == [0, 1] and len(flagged_ranks[1]) == 300
    assert 299 in flagged_ranks[0] and len(flagged_ranks[0]) < 100


def test_drops_conflicting_and_invalid_labels(spark):
    rows = [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, 7), (4, 0), (None, 1)]
    assert_same_rows(
        get_valid_labels(
            create_small_df(spark, rows, "doc_id long, toxic int"), "toxic"
        ),
        [(1, 1), (4, 0)],
    )


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    first, second = (
        sample_by_hash(spark.range(5000, numPartitions=n), ["id"], 100).collect()
        for n in (1, 7)
    )
    assert first == second and len(first) == 100


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids_df = create_small_df(
        spark, [(None,), *((doc_id,) for doc_id in range(-20, 20))], "doc_id long"
    )
    expected = [
        (None, False),
        *((doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in range(-20, 20)),
    ]
    assert_same_rows(ids_df.withColumn("held_out", in_fold(2, folds=4)), expected)


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    assert (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(map_texts(str.upper, "string"))
        .first()[0]
        == "A�B"
    )
