"""Tests for SimHash fingerprints, anchors and near-duplicate groups against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ninefold.llm.covering import BitBlock, choose_blocks, build_spanning_edges
from ninefold.llm.queries import near_duplicate_components
from ninefold.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from ninefold.operators.forest import find_component_roots
from ninefold.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, read_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component, linking pairs by Hamming distance."""
    values = np.array(fingerprints, np.uint64)
    return find_component_roots(
        *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    )[1].tolist()


def test_groups_match_brute_force(spark, medium_data):
    rows = sorted(
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_rows(medium_data, "documents")
    )
    roots = reference_groups([value for _, value in rows], 4)
    expected = [
        (doc_id, f"{value:016x}", rows[root][0])
        for (doc_id, value), root in zip(rows, roots)
    ]
    assert len(set(roots)) < len({value for _, value in rows}) < len(rows)
    assert_same_rows(near_duplicate_components(spark, medium_data), expected)


def test_word_probes_exactly_the_anchors_within_radius_plus_threshold():
    flips = BitBlock(shift=0, width=9, threshold=1).flips_by_syndrome()
    words_by_syndrome = BitBlock(shift=0, width=9, threshold=8).flips_by_syndrome()
    for syndrome, words in enumerate(words_by_syndrome):
        assert flips[syndrome][0].bit_count() <= 1
        for word in words:
            expected_anchors = {
                anchor
                for anchor in words_by_syndrome[0]
                if (anchor ^ word).bit_count() <= 2
            }
            assert {word ^ flip for flip in flips[syndrome]} == expected_anchors


@pytest.mark.parametrize("fingerprints", [10, 10**11])
def test_blocks_are_disjoint_and_satisfy_pigeonhole_bound(fingerprints):
    for distance in range(12):
        blocks = choose_blocks(distance, fingerprints, tile_size=1024)
        assert sum(block.threshold + 1 for block in blocks) == distance + 1
        assert all(
            a.shift + a.width <= b.shift <= 64 - b.width
            for a, b in combinations(blocks, 2)
        )
    assert len(choose_blocks(4, fingerprints, tile_size=1024)) == (
        3 if fingerprints == 10 else 2
    )


@pytest.mark.parametrize(
    ("corpus_size", "tile_size"), [(10, 1024), (10, 8), (10**11, 1024)]
)
def test_spanning_edges_preserve_components_without_all_pairs_in_dense_clusters(
    spark, monkeypatch, corpus_size, tile_size
):
    monkeypatch.setattr("ninefold.llm.covering.row_count", lambda _: corpus_size)
    rng = random.Random(3)

    def flip_random_bits(
        value: int, num_bits: int, positions: range = range(64)
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    dense_cluster = [
        flip_random_bits(centres[2], 2, range(0, 64, 3)) for _ in range(400)
    ]
    values = list(
        {
            *centres,
            *(flip_random_bits(centre, rng.randint(3, 5)) for centre in centres),
            *dense_cluster,
        }
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    edge_rows = build_spanning_edges(fingerprints_df, 4, tile_size).collect()

    index_by_value = {value: i for i, value in enumerate(signed_values)}
    edges = {(index_by_value[a], index_by_value[b]) for a, b in edge_rows} | {
        (i, i) for i in range(len(values))
    }
    assert find_component_roots(*np.array(list(edges)).T)[
        1
    ].tolist() == reference_groups(values, 4)
    assert tile_size < 1024 or len(edges) < len(set(dense_cluster)) ** 2 / 8


def test_groups_edge_case_rows(odd_docs):
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (None, None),
        (10, 9),
        *((n, n) for n in (4, 5, 6, 7, 8, 9, 9, 9)),
    ]
    groups = find_near_duplicate_groups(odd_docs).collect()
    assert_same_rows(
        [(row.doc_id, row.component_id) for row in groups],
        [*expected, (-(2**63), -(2**63))],
    )
    assert sorted(row.fingerprint % 2**64 for row in groups) == sorted(
        reference_fingerprint(text) for _, text in EDGE_CASE_ROWS
    )


def test_deduplicates_heavily_skewed_input(spark, tiny_tasks):
    unique_rows = [(i, generate_prose(60, seed=i)) for i in range(200)]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, unique_rows + [unique_rows[7]] * 100 + [(500, unique_rows[9][1])] * 2
        )
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), unique_rows)


def test_keeps_one_unmodified_row_per_group(odd_docs):
    rows = odd_docs.collect()
    assert_same_rows(
        drop_near_duplicates(odd_docs),
        [rows[i] for i in (0, 3, 4, 5, 6, 7, 8, 10, 12, 14)],
    )
