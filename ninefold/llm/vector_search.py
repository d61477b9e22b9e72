"""Approximate nearest neighbour search by inner product, using random projection forests.

A single tree, fitted on a bounded sample, partitions the vectors into cells and routes each query to nearby cells.
Each cell, however large, is split into shards, and its queries into blocks. A task builds a forest over one shard,
searches it for one block, and reranks the candidates by exact score. The numbers of cells and leaves to probe are
tuned automatically: both are increased until sampled queries reach the target recall against brute force.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ninefold.llm.labels import sample_by_hash
from ninefold.llm.projection_forest import ProjectionForest
from ninefold.runtime import checkpoint, row_count, create_small_df

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes (shard vectors, query block, rows needed per query); returns a function from a query to its sorted candidate rows.
IndexBuilder = Callable[
    [np.ndarray, np.ndarray, int], Callable[[np.ndarray], np.ndarray]
]


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the search.

    ``sample_rows`` caps the sample used to fit the cells, and ``trial_queries`` the queries used to measure recall.
    Each task processes about ``shard_rows`` vectors and ``block_rows`` queries.
    """

    recall: float = 0.95
    trees: int = 48
    leaf_size: int = 24
    shard_rows: int = 16_384
    block_rows: int = 4096
    sample_rows: int = 32_768
    trial_queries: int = 64


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` approximate neighbours per query, by inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own
    id, and ties are broken by the smaller id. Rows with a null id are dropped, as are vectors that are null, empty,
    all zeros or contain a null or non-finite value. Shorter vectors are zero-padded. Duplicate ids
    are returned once, with their highest score.
    """
    if k < 1 or not 0 < settings.recall <= 1:
        raise ValueError("k must be positive, and the recall between 0 and 1")
    vectors, queries, num_vectors = _filter_valid_vectors(vectors, queries)
    query_sample = _collect_sample(queries, settings.trial_queries)
    if not (num_vectors and len(query_sample)):
        return _top_k_per_query(
            create_small_df(
                vectors.sparkSession, [], "query_id long, vec_id long, score double"
            ),
            k,
        )

    # Split the allowed recall loss evenly between the two stages: cell probing and leaf probing.
    stage_recall = (1 + settings.recall) / 2
    sample = np.unique(_collect_sample(vectors, settings.sample_rows), axis=0)
    cell_tree = ProjectionForest(
        sample,
        1,
        leaf_size=max(
            len(sample) * settings.shard_rows // (2 * num_vectors), 2 * k + 2
        ),
    )
    num_probes = cell_tree.leaves_for_recall(query_sample, k + 1, stage_recall)

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(cell_tree.home_leaves(_to_matrix(embeddings)))

    @F.arrow_udf("array<long>")
    def find_probe_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(islice(cell_tree.walk(query), num_probes))
                for query in _to_matrix(embeddings)
            ]
        )

    def build_forest_index(
        shard: np.ndarray, block: np.ndarray, min_candidates: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        forest = ProjectionForest(shard, settings.trees, settings.leaf_size)
        num_leaves = forest.leaves_for_recall(
            block[:: -(-len(block) // settings.trial_queries)], k + 1, stage_recall
        )
        return lambda query: forest.contenders(
            query, forest.candidates(query, num_leaves, min_candidates), min_candidates
        )

    assigned_vectors = vectors.withColumn("cell", assign_cell("embedding"))
    routed_queries = queries.withColumn(
        "cell", F.explode(find_probe_cells("embedding"))
    )
    return _search_cells(
        assigned_vectors, routed_queries, build_forest_index, k, settings
    )


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find exact neighbours by blockwise brute force, as ground truth for `find_nearest_neighbours`."""
    vectors, queries = (
        df.withColumn("cell", F.lit(0).cast("long"))
        for df in _filter_valid_vectors(vectors, queries)[:2]
    )
    return _search_cells(
        vectors, queries, lambda shard, *_: lambda _: np.arange(len(shard)), k, settings
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .selectExpr("ifnull(avg(zeroifnull(hit)), 1d)")
        .first()[0]
    )


def _filter_valid_vectors(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the valid rows of both inputs, zero-padded to the same dimension, and the valid ``vectors`` row count."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_dfs = [
        df.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)
        for df in (vectors, queries)
    ]
    shapes = [
        df.selectExpr("count(*)", "zeroifnull(max(size(embedding)))").first()
        for df in valid_dfs
    ]
    padding = F.array_repeat(
        F.lit(0).cast("float"), max(dim for _, dim in shapes) - F.size("embedding")
    )
    return (
        *(
            df.withColumn("embedding", F.concat("embedding", padding))
            for df in valid_dfs
        ),
        shapes[0][0],
    )


def _collect_sample(df: DataFrame, limit: int) -> np.ndarray:
    sample = sample_by_hash(df, ["vec_id"], limit).toArrow().sort_by("vec_id")
    return _to_matrix(sample["embedding"].combine_chunks())


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1 if len(embeddings) else 0)
    )


def _search_cells(
    vectors: DataFrame,
    queries: DataFrame,
    build_index: IndexBuilder,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Search every (shard, query block) pair in each ``cell``. Sharding by id spreads out duplicate vectors."""

    def count_splits(df: DataFrame, rows_per_split: int, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_split).cast("int").alias(alias)
        )

    # Small enough to broadcast: one row per cell, and there are fewer cells than sampled vectors.
    grid = count_splits(vectors, settings.shard_rows, "shards").join(
        count_splits(queries, settings.block_rows, "blocks"), "cell"
    )
    grid = checkpoint(grid)
    num_tiles = (
        grid.selectExpr("sum(bigint(shards) * blocks)").first()[0]
        if row_count(grid)
        else 1
    )

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        tiled = df.join(F.broadcast(grid), "cell").selectExpr(
            *df.columns,
            f"pmod(hash(vec_id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
        num_partitions = min(
            4 * num_tiles, 64 * df.sparkSession.sparkContext.defaultParallelism
        )
        return tiled.repartition(num_partitions, "cell", "shard", "block").groupBy(
            "cell", "shard", "block"
        )

    cogrouped = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _search_tile(shard, block, build_index, k),
        "query_id long, vec_id long, score double",
    )
    return _top_k_per_query(candidates, k)


def _search_tile(
    shard: pa.Table, block: pa.Table, build_index: IndexBuilder, k: int
) -> pa.Table:
    if not (len(shard) and len(block)):
        return _RESULT_SCHEMA.empty_table()
    ids, vectors = _drop_excess_duplicates(shard, copies=k + 1)
    block = block.sort_by("vec_id")
    queries = _to_matrix(block["embedding"].combine_chunks())
    # Over-fetch, because self-matches and extra rows with a duplicate id do not count towards k.
    get_candidates = build_index(
        vectors, queries, k + 1 + np.count_nonzero(ids[1:] == ids[:-1])
    )
    results = []
    for query_id, query in zip(block["vec_id"].to_pylist(), queries):
        rows = get_candidates(query)
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        top_k = _top_k_indices(ids[rows], scores, k)
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _drop_excess_duplicates(
    shard: pa.Table, copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, keeping the ``copies`` smallest ids per vector; no others can reach the top k."""
    vectors, vector_indices = np.unique(
        _to_matrix(shard["embedding"].combine_chunks()), axis=0, return_inverse=True
    )
    vector_indices, ids = np.unique(
        np.column_stack([vector_indices, shard["vec_id"].to_numpy()]), axis=0
    ).T
    keep = np.flatnonzero(
        np.arange(len(vector_indices)) - np.searchsorted(vector_indices, vector_indices)
        < copies
    )
    keep = keep[np.argsort(ids[keep], kind="stable")]
    return ids[keep], vectors[vector_indices[keep]]


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` indices by score, plus one per duplicate in the sorted ``ids``. Earlier rows win ties."""
    k = min(k + np.count_nonzero(ids[1:] == ids[:-1]), len(ids))
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if k
        else np.zeros(0, np.int64)
    )
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    deduped = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = deduped.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
