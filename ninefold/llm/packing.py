"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into full-length pieces and one shorter remainder. Only the histogram of piece lengths
is collected to the driver. `cutting_stock` turns it into packing patterns, and a piece's rank among pieces of
the same length determines its slot in a pattern. The ranking shuffles the tokens once, without skew. If only
the layout and checksum columns are selected, Spark shuffles token ids only for pieces that may be split again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ninefold.llm.cutting_stock import Run, plan_pattern_runs
from ninefold.llm.salting import SaltedRanking
from ninefold.runtime import new_work_dir, create_small_df

CAPACITY = 2048
END_ID = 1

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    max_padding: float = 0.01,
) -> DataFrame:
    """Pack the ``ids`` of each document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``ids`` is a binary column of little-endian 32-bit integers, as produced by `ninefold.llm.bpe.encode_token_bytes`.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence (both contiguous from 0), its ``ids`` and their ``ids_crc32``.
    The padding fraction of every sequence but the last is at most ``max_padding``. Pieces that fit no such
    pattern, e.g. when all are just over half a sequence, are concatenated and split again at sequence boundaries.

    Null or empty ``ids`` produce only the end token. Duplicate rows and rows with a null id are all packed.
    Other columns are ignored. The layout depends only on the input rows and the number of shuffle partitions.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "the capacity must be positive, and the padding a share between 0 and 1"
        )
    pieces = _materialize_pieces(_split_into_pieces(docs, capacity, end_id))
    ranking = SaltedRanking(pieces, "length", ["doc_id", "start", "ids_hash"])
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in ranking.counts.collect():
        histogram[length] = count

    runs, leftovers = plan_pattern_runs(histogram, max_padding)
    leftover_run = Run(
        {
            length: int(leftovers[length])
            for length in np.flatnonzero(leftovers).tolist()
        },
        uses=1,
    )
    slots = create_small_df(
        docs.sparkSession,
        list(_iter_slots([*runs, leftover_run], capacity)),
        "length long, first_rank long, pieces long, copies long, first_position long",
    )
    # Every run exhausts a length or a pattern, so there are only a few slots per length regardless of corpus size.
    positioned = (
        ranking.with_rank(_with_leftover_ids(pieces, ranking, histogram, leftovers))
        .join(F.broadcast(slots), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .withColumn(
            "position",
            F.expr(
                f"first_position + (nth div copies) * {capacity} + nth % copies * length"
            ),
        )
    )
    return _split_at_sequence_boundaries(positioned, capacity)


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence.

    Returns ``sequence_id, input_ids, n_tokens, doc_ids, piece_lengths``. ``input_ids`` is an array padded
    to ``capacity``, unless ``n_tokens`` is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = (
        pieces.repartition("sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    n_tokens = F.size("ids")
    padding = F.array_repeat(
        F.lit(pad_id),
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens),
    )
    return sequences.withColumn(
        "ids", F.arrow_udf(_concat_token_ids, "array<int>")("pieces.ids")
    ).select(
        "sequence_id",
        F.concat("ids", padding).alias("input_ids"),
        n_tokens.alias("n_tokens"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _concat_token_ids(sequences: pa.Array) -> pa.Array:
    return pa.array(
        [np.frombuffer(b"".join(pieces), "<i4") for pieces in sequences.to_pylist()],
        pa.list_(pa.int32()),
    )


def _split_into_pieces(docs: DataFrame, capacity: int, end_id: int) -> DataFrame:
    ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    )
    return (
        docs.select("doc_id", ids.alias("ids"))
        .withColumn("doc_tokens", _token_count())
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.col("doc_tokens").cast("int") - 1, F.lit(capacity)
                )
            ),
        )
        .withColumn(
            "ids",
            F.substring("ids", F.col("start") * _ID_BYTES + 1, capacity * _ID_BYTES),
        )
        .withColumns(
            {"length": _token_count(), "ids_hash": F.xxhash64("ids", "doc_tokens")}
        )
        .withColumn("ids_crc32", F.crc32("ids"))
    )


def _token_count() -> Column:
    return F.expr(f"octet_length(ids) div {_ID_BYTES}")


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    """Write the pieces to Parquet and read them back.

    Parquet stores the ids in half the space of a checkpoint, and column pruning skips them when counting lengths.
    """
    path = new_work_dir(pieces.sparkSession)
    pieces.write.parquet(path, compression="zstd")
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path)


def _with_leftover_ids(
    pieces: DataFrame,
    ranking: SaltedRanking,
    histogram: np.ndarray,
    leftovers: np.ndarray,
) -> DataFrame:
    """Move ``ids`` to ``loose_ids`` for pieces that may rank past the last pattern slot for their length."""
    rank_limits = [
        (length, int(histogram[length] - leftovers[length]))
        for length in np.flatnonzero(leftovers).tolist()
    ]
    flagged = ranking.with_may_reach(
        pieces,
        create_small_df(pieces.sparkSession, rank_limits, "length long, limit long"),
    )
    ids = F.col("ids")
    may_be_leftover = F.col("may_reach")
    return flagged.withColumns(
        {
            "ids": F.when(~may_be_leftover, ids),
            "loose_ids": F.when(may_be_leftover, ids),
        }
    )


def _iter_slots(runs: Sequence[Run], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the rank range of each piece length in each run, and its first position in the concatenated sequences."""
    next_rank, run_position = [0] * (capacity + 1), 0
    for pattern, uses in runs:
        position = run_position
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], copies * uses, copies, position
            next_rank[length] += copies * uses
            position += copies * length
        run_position += uses * capacity


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    head_length = F.least("length", capacity - F.col("position") % capacity)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    return (
        pieces.select("*", F.inline(parts))
        .filter("taken > 0")
        .withColumn(
            "part",
            F.expr(
                f"substr(loose_ids, int(skipped) * {_ID_BYTES} + 1, int(taken) * {_ID_BYTES})"
            ),
        )
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"(position + skipped) div {capacity} AS sequence_id",
            f"(position + skipped) % {capacity} AS offset",
            "coalesce(part, ids) AS ids",
            "coalesce(crc32(part), ids_crc32) AS ids_crc32",
        )
    )
