"""Hamming-distance similarity join on 64-bit fingerprints, using the anchors of a covering code as join keys.

Every word is within the covering radius of some anchor, called its home anchor. Replicating each word to
all anchors within that radius plus the threshold puts it at the home anchor of every similar word
(Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

A single code over all 64 bits would need over 100,000 replicas per fingerprint at a threshold of 4. The
bits are therefore split into blocks, each with its own Hamming code and part of the threshold, such that
similar fingerprints are within the block threshold in at least one block. This loses no matches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil, comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ninefold.operators import forest
from ninefold.operators.skew import broadcast_if_small
from ninefold.runtime import checkpoint, row_count, register_pickle_by_value

register_pickle_by_value(forest)

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1


@dataclass(frozen=True)
class BitBlock:
    """A block of ``width`` bits starting at bit ``shift``, with a Hamming distance limit of ``threshold``.

    Its anchors are the codewords of a lengthened Hamming code: every nonzero syndrome matches some single bit.
    """

    shift: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def anchors(self) -> int:
        return 2 ** (self.width - self.check_bits)

    @property
    def visits(self) -> float:
        """The replication factor: the mean number of anchors a word is assigned to."""
        return (
            sum(
                comb(self.width, n) for n in range(COVERING_RADIUS + self.threshold + 1)
            )
            / 2**self.check_bits
        )

    def flips_by_syndrome(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that map a word to each anchor in range, home anchor first."""
        masks = [[] for _ in range(2**self.check_bits)]
        for distance in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                masks[reduce(xor, map(self._bit_syndrome, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def word(self, fingerprint: Column) -> Column:
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            2**self.width - 1
        )

    def syndrome(self, word: Column) -> Column:
        parity_masks = [
            sum(
                1 << bit
                for bit in range(self.width)
                if self._bit_syndrome(bit) >> check_bit & 1
            )
            for check_bit in range(self.check_bits)
        ]
        return sum(
            F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check_bit
            for check_bit, mask in enumerate(parity_masks)
        )

    def _bit_syndrome(self, bit: int) -> int:
        return bit % (2**self.check_bits - 1) + 1


def choose_blocks(
    max_distance: int, num_fingerprints: int, tile_size: int
) -> list[BitBlock]:
    """Choose the block layout with the lowest estimated shuffle volume.

    Wider blocks need more replicas, but have far more anchors to distribute them over.
    """

    def split_into_blocks(num_blocks: int) -> list[BitBlock]:
        widths = [
            len(part) for part in np.array_split(range(FINGERPRINT_BITS), num_blocks)
        ]
        # Exceeding every block's threshold takes max_distance + 1 differing bits.
        budgets = [
            len(part) for part in np.array_split(range(max_distance + 1), num_blocks)
        ]
        return [
            BitBlock(sum(widths[:i]), widths[i], budget - 1)
            for i, budget in enumerate(budgets)
            if budget
        ]

    def estimate_shuffle_cost(blocks: list[BitBlock]) -> float:
        return sum(
            block.visits * (1 + 2 * num_fingerprints / block.anchors / tile_size)
            for block in blocks
        )

    return min(
        (
            split_into_blocks(max(2, ceil((max_distance + 1) / budget)))
            for budget in (2, 3)
        ),
        key=estimate_shuffle_cost,
    )


def build_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the graph of similar ``fingerprint`` values.

    The fingerprints are distinct, and two are similar if their Hamming distance is at most ``max_distance``.
    Each anchor's residents (fingerprints whose home it is) are compared with its visitors (all fingerprints
    assigned to it). Skewed anchors are split into tiles of about ``tile_size`` of each, which separate tasks
    compare. A tile emits fewer edges than it has members, no matter how many pairs match.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    blocks = choose_blocks(max_distance, row_count(fingerprints_df), tile_size)
    assignments_df = reduce(
        DataFrame.unionByName,
        (_assign_anchors(fingerprints_df, block) for block in blocks),
    )

    grid_sizes_df = assignments_df.groupBy("anchor").agg(
        F.ceil(F.count_if("at_home") / tile_size).cast("int").alias("rows"),
        F.ceil(F.count("*") / tile_size).cast("int").alias("columns"),
    )
    skewed_anchors_df = broadcast_if_small(
        checkpoint(grid_sizes_df.filter("columns > 1"))
    )
    sized_df = (
        assignments_df.join(skewed_anchors_df, "anchor", "left")
        .fillna(1, ["rows", "columns"])
        .filter("rows > 0")
    )
    # Replicate each visitor along one column of the anchor's tile grid, and each resident also along one row.
    visitors_df = sized_df.selectExpr(
        "anchor",
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(hash(fingerprint), columns) AS column",
        "fingerprint",
    )
    residents_df = sized_df.filter("at_home").selectExpr(
        "anchor",
        "pmod(hash(fingerprint), rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
        "fingerprint",
    )
    members_df = visitors_df.withColumnRenamed("fingerprint", "visitor").unionByName(
        residents_df.withColumnRenamed("fingerprint", "resident"),
        allowMissingColumns=True,
    )
    tile_keys = ["anchor", "row", "column"]
    tiles_df = (
        members_df.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.collect_list("resident").alias("residents"),
            F.collect_list("visitor").alias("visitors"),
        )
        .filter("size(residents) > 0 AND (size(visitors) > 1 OR visitors != residents)")
    )
    return tiles_df.drop(*tile_keys).mapInArrow(
        lambda batches: _compare_tiles(batches, max_distance), "a long, b long"
    )


def _assign_anchors(fingerprints_df: DataFrame, block: BitBlock) -> DataFrame:
    word = block.word(F.col("fingerprint"))
    masks = F.from_json(
        F.lit(json.dumps(block.flips_by_syndrome())), "array<array<bigint>>"
    )
    exploded_df = fingerprints_df.select(
        "fingerprint", F.posexplode(F.get(masks, block.syndrome(word)))
    )
    anchor = word.bitwiseXOR(F.col("col")) * FINGERPRINT_BITS + block.shift
    return exploded_df.select(
        "fingerprint", anchor.alias("anchor"), (F.col("pos") == 0).alias("at_home")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile in zip(batch["residents"], batch["visitors"]):
            residents, visitors = (members.values.to_numpy() for members in tile)
            distances = np.bitwise_count(
                (residents[:, None] ^ visitors).view(np.uint64)
            )
            resident_indices, visitor_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(resident_indices):
                edges.append(
                    np.stack(
                        forest.find_component_roots(
                            residents[resident_indices], visitors[visitor_indices]
                        )
                    )
                )
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])
