"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

Construction starts from one state with an arc for every byte, and each merge adds a gadget (Berglund, Martens and
van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Every word corresponds to exactly one path.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]

_START_STATE = 0
_PAGE_SHIFT = 10
_PAGE_BITS = 1 << _PAGE_SHIFT
_POSITIONS_PER_CHUNK = 1 << 15


class TokenAutomaton:
    """BPE tokenization DFA whose transition table holds one bitset per state.

    All arcs with the same label lead to the same state, so a row needs only one bit per token.
    Rows are split into copy-on-write pages, which a state shares with the state it was cloned from.
    """

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]) -> None:
        columns, ban_counts = _assign_token_columns(len(labels), merges)
        pages = [(1 << _PAGE_BITS) - 1]
        rows = np.zeros((len(merges) + 1, len(labels) // _PAGE_BITS + 1), np.int32)
        targets = [_START_STATE] * len(labels)
        active_tokens = {token for token, label in enumerate(labels) if len(label) == 1}

        for new_state, ((left, right, merged), ban_count) in enumerate(
            zip(merges, ban_counts), start=1
        ):
            middle_state = targets[left]
            right_column = columns[right]
            has_arc = (
                pages[rows[middle_state, right_column // _PAGE_BITS]]
                >> right_column % _PAGE_BITS
                & 1
            )
            if not (left in active_tokens and right in active_tokens and has_arc):
                continue
            # Add the gadget: ``merged`` bypasses both arcs, and ``left`` now leads to a clone with no ``right`` arc.
            active_tokens.add(merged)
            targets[merged], targets[left] = targets[right], new_state
            rows[new_state] = rows[middle_state]
            page_index = right_column // _PAGE_BITS
            mask = (1 << ban_count) - 1 << right_column % _PAGE_BITS
            while mask:
                pages.append(pages[rows[new_state, page_index]] & ~mask)
                rows[new_state, page_index] = len(pages) - 1
                page_index = page_index + 1
                mask = mask >> _PAGE_BITS

        self._rows = rows
        self._pages = np.frombuffer(
            b"".join(page.to_bytes(_PAGE_BITS // 8, "little") for page in pages),
            np.uint8,
        )
        self._columns = np.array(columns, np.int32)
        self._targets = np.array(targets, np.int32)
        self._sizes = np.array([len(label) for label in labels], np.int32)
        self._trie = _LabelTrie({labels[token]: token for token in active_tokens})

    def has_arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        columns = self._columns.take(tokens)
        pages = self._rows.take(states * self._rows.shape[1] + (columns >> _PAGE_SHIFT))
        bit_indices = pages << _PAGE_SHIFT | columns & _PAGE_BITS - 1
        return self._pages.take(bit_indices >> 3) >> (bit_indices & 7) & 1 == 1

    def encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the non-empty words that ``offsets`` delimits in the bytes ``data``; return tokens and their offsets.

        All words are processed in lockstep, following every arc whose label matches at the current position.
        Each prefix also has a unique path, so storing one token per position is enough to backtrack.
        """
        lengths = np.diff(offsets)
        word_ends = np.repeat(offsets[1:], lengths)
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        token_ending_at = np.zeros(len(data), np.int32)
        for chunk_start in range(0, len(data), _POSITIONS_PER_CHUNK):
            starts, tokens = self._trie.matches(
                data,
                depth_order[chunk_start : chunk_start + _POSITIONS_PER_CHUNK],
                word_ends,
            )
            for low, high in pairwise(
                [0, *np.flatnonzero(np.diff(depths[starts])) + 1, len(starts)]
            ):
                positions = starts[low:high]
                candidates = tokens[low:high]
                if depths[positions[0]]:
                    valid = np.flatnonzero(
                        self.has_arcs(
                            self._targets.take(token_ending_at.take(positions - 1)),
                            candidates,
                        )
                    )
                    positions = positions[valid]
                    candidates = candidates[valid]
                token_ending_at[positions + self._sizes.take(candidates) - 1] = (
                    candidates
                )

        on_path = np.zeros(len(data), bool)
        positions = offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            token_sizes = self._sizes[token_ending_at[positions]]
            positions = (positions - token_sizes)[depths[positions] >= token_sizes]
        return (
            token_ending_at[on_path],
            np.concatenate([[0], np.cumsum(on_path)])[offsets],
        )


def _assign_token_columns(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's transition table column, and how many columns each merge bans, starting at its right token.

    A merged token inherits the source states that its left token has at merge time. Banning a token from a state
    therefore also bans the tokens that later extend it to the right. These descendants get the columns just after it.
    """
    subtree_sizes = [1] * vocab_size
    offset_from_parent = {}
    ban_counts = []
    for left, right, merged in reversed(merges):
        if (
            merged in offset_from_parent
            or left in offset_from_parent
            or right in offset_from_parent
        ):
            raise ValueError("every merge must make a new token from earlier ones")
        offset_from_parent[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        ban_counts.append(subtree_sizes[right])

    columns, next_column = [0] * vocab_size, 0
    for token in range(vocab_size):
        if token not in offset_from_parent:
            columns[token], next_column = (
                next_column,
                next_column + subtree_sizes[token],
            )
    for left, _, merged in merges:
        columns[merged] = columns[left] + offset_from_parent[merged]
    return columns, ban_counts[::-1]


class _LabelTrie:
    """Double-array trie that matches labels at given positions. A node's children are at ``base[node] + byte``."""

    def __init__(self, token_ids: dict[bytes, int]) -> None:
        children: dict[bytes, set[int]] = {}
        for label in token_ids:
            for depth, byte in enumerate(label):
                children.setdefault(label[:depth], set()).add(byte)
        nodes, bases, next_slot = {b"": 0}, {}, 256
        for prefix, child_bytes in children.items():
            bases[prefix] = next_slot - min(child_bytes)
            nodes.update(
                {prefix + bytes([byte]): bases[prefix] + byte for byte in child_bytes}
            )
            next_slot = bases[prefix] + max(child_bytes) + 1

        self._bases, self._parents, self._tokens = np.full(
            (3, next_slot + 256), -1, np.int32
        )
        slots = list(nodes.values())
        self._bases[slots] = [bases.get(prefix, 0) for prefix in nodes]
        self._parents[slots] = [
            nodes[prefix[:-1]] if prefix else -1 for prefix in nodes
        ]
        self._tokens[slots] = [token_ids.get(prefix, -1) for prefix in nodes]

    def matches(
        self, data: np.ndarray, starts: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and token of every label that matches at a start within its word, in ``starts`` order."""
        start_indices = np.arange(len(starts), dtype=np.uint16)
        positions = starts
        nodes = np.zeros(len(starts), np.int32)
        results = []
        while len(start_indices):
            children = self._bases.take(nodes) + data.take(positions)
            has_child = self._parents.take(children) == nodes
            tokens = self._tokens.take(children)
            matched = np.flatnonzero(has_child & (tokens >= 0))
            results.append((start_indices[matched], tokens[matched]))
            active = np.flatnonzero(
                has_child & (positions + 1 < word_ends.take(positions))
            )
            start_indices = start_indices[active]
            positions = positions[active] + 1
            nodes = children[active]
        start_indices, tokens = map(np.concatenate, zip(*results))
        order = np.argsort(start_indices, kind="stable")
        return starts.take(start_indices[order]), tokens[order]
