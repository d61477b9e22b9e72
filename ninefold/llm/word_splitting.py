r"""Pre-tokenize UTF-8 texts into the words that a byte-level BPE tokenizer encodes independently.

Words are the matches of this pattern, computed for a whole batch at once from per-byte character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

OTHER, LETTER, NUMBER, SPACE = range(4)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using tokenizers because its Unicode version differs from Python's."""
    surrogates = slice(0xD800, 0xE000)
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), surrogates)
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        classes[
            to_code_points(
                normalizers.Replace(Regex(negated_pattern), "").normalize_str(all_chars)
            )
        ] = char_class
    return classes


def find_word_boundaries(
    text_bytes: bytes, text_offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a word boundary mask with one entry per byte of ``text_bytes`` and one for its end.

    Words never span any of the ``text_offsets``.
    """
    data = np.frombuffer(text_bytes, np.uint8)
    byte_classes = np.frombuffer(
        bytearray(text_bytes).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    byte_classes[non_ascii] = classes[
        to_code_points(data[non_ascii].tobytes().decode())
    ][np.cumsum(data[non_ascii] >= 0xC0) - 1]

    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. If it is an ASCII space, it becomes the word's prefix.
    ends_whitespace = (
        (byte_classes[:-1] == SPACE)
        & (byte_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_prefix_space = ends_whitespace & (data[:-1] == ord(" "))
    is_word_boundary[1:-1] &= ~is_prefix_space
    is_word_boundary[:-2] |= is_prefix_space
    last_char_offsets = np.flatnonzero(ends_whitespace & ~is_prefix_space)
    while (is_continuation_byte := data[last_char_offsets] & 0xC0 == 0x80).any():
        last_char_offsets -= is_continuation_byte
    is_word_boundary[last_char_offsets] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_boundary[matches + 1] = False
        is_word_boundary[matches + 1 + len(suffix)] = True
    return is_word_boundary
