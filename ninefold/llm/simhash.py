"""SimHash near-duplicate detection (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Texts are scanned once to compute fingerprints. Any number of exact duplicates then collapses to one fingerprint.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ninefold.llm.covering import build_spanning_edges
from ninefold.llm.salting import salted_left_join
from ninefold.llm.texts import map_texts, temp_column_name
from ninefold.operators.components import connected_components
from ninefold.operators.skew import broadcast_if_small
from ninefold.runtime import checkpoint, row_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16
_MAX_TASK_EDGES = 10_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row; other columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. Texts with no words have fingerprint 0 and so form one group. Duplicate rows are kept.
    Rows with a null id are grouped like any other, and a group of only such rows has a null ``component_id``.
    """
    return _with_canonical_keys(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group from `find_near_duplicate_groups`: the one with the smallest id.

    Null ids sort last, and a text hash breaks ties. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _with_canonical_keys(docs, shingle_words, max_distance)
    key_counts = members.groupBy(
        "document", (F.col("document") == F.col("leader")).alias("leads")
    ).count()
    duplicates = checkpoint(key_counts.filter("NOT leads OR count > 1"))
    key_col = temp_column_name(docs)
    keyed_docs = docs.withColumn(key_col, _document_key())

    def select_join_keys(df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            df.select(F.col("document").alias(key_col)), row_count(df)
        )

    deduped = keyed_docs.join(select_join_keys(duplicates), key_col, "left_anti")
    repeated_canonical = duplicates.filter("leads")
    if not repeated_canonical.isEmpty():
        # Deduplicate only these rows; otherwise a single duplicate row would send every text through an aggregation.
        deduped = deduped.unionByName(
            keyed_docs.join(
                select_join_keys(repeated_canonical), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: a bitwise majority vote over the XXH64 hashes of all shingles, including repeats.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A short text forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(lambda text: _simhash(text, shingle_words), "long")


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids, and sorts by id with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``leader``, the canonical (smallest) key in its group."""
    hashed_docs = checkpoint(
        docs.select(
            _document_key().alias("document"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("rows")
        )
    )

    components = connected_components(
        build_spanning_edges(fingerprints, max_distance), [], _MAX_TASK_EDGES
    )
    # Most fingerprints are singletons (one document, no edges) and can be left out of the lookup.
    non_singletons = checkpoint(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_keys = non_singletons.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    lookup = salted_left_join(
        non_singletons, canonical_keys, "component", spread_by=["fingerprint"]
    ).select("fingerprint", "leader")
    joined = salted_left_join(
        hashed_docs, lookup, "fingerprint", spread_by=["document"]
    )
    return joined.withColumn("leader", F.coalesce("leader", "document"))
