"""Byte-level BPE encoding and decoding with a token automaton, matching the output of the tokenizers library.

The merges are compiled once and serialized with the tasks. No shuffle is needed. Words are deduplicated
within each batch of a few megabytes of text, so the automaton encodes each distinct word once per batch.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ninefold.llm.texts import map_text_batches
from ninefold.llm.token_automaton import Merge, TokenAutomaton
from ninefold.llm.word_splitting import character_classes, find_word_boundaries

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


class Tokenizer:
    """Byte-level BPE tokenizer.

    ``labels`` holds the bytes of each token id. Every occurrence of a string in ``special_tokens`` is
    encoded as that token's single id.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        merges: Sequence[Merge],
        special_tokens: Mapping[bytes, int],
        char_classes: np.ndarray,
    ) -> None:
        self.labels = pa.array(labels, pa.large_binary())
        self._automaton = TokenAutomaton(labels, merges)
        self._classes = char_classes
        self._special = dict(
            sorted(special_tokens.items(), key=lambda item: -len(item[0]))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        data, text_offsets = _flatten_strings(texts)
        special_spans = np.array(
            list(self._special_spans(data, text_offsets)), np.int64
        ).reshape(-1, 2)
        is_boundary = find_word_boundaries(
            data, np.concatenate([text_offsets, special_spans.ravel()]), self._classes
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_boundary)

        words = _to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_distinct(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(first_word_indices), encoded.values
        )

    def _special_spans(
        self, data: bytes, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if any(token in data for token in self._special):
            pattern = re.compile(b"|".join(map(re.escape, self._special)))
            for start, end in pairwise(text_offsets):
                yield from (
                    match.span() for match in pattern.finditer(data, start, end)
                )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        data, offsets = _flatten_strings(words)
        ids, id_offsets = self._automaton.encode_words(
            np.frombuffer(data, np.uint8), offsets
        )
        encoded = pa.ListArray.from_arrays(id_offsets, ids)
        special_indices = pc.index_in(words, pa.array(list(self._special), words.type))
        if special_indices.null_count == len(special_indices):
            return encoded
        return pc.coalesce(
            pa.array(
                [[token_id] for token_id in self._special.values()], encoded.type
            ).take(special_indices),
            encoded,
        )


def load_tokenizer(path: str | None = None, special_as_text: bool = False) -> Tokenizer:
    """Load and compile a byte-level BPE file in the tokenizers library's format.

    ``path`` defaults to `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``. Executors do not need a copy of the file.
    With ``special_as_text``, special token strings are encoded as ordinary text. Raises `ValueError`
    if the file uses settings that the automaton does not support.
    """
    return _compile_tokenizer(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_bytes(),
        special_as_text,
    )


def encode_token_ids(tokenizer: Tokenizer) -> Column:
    """Encode the full ``text`` column as token ids, adding no special tokens. Null and empty texts yield no ids."""
    return map_text_batches(tokenizer.encode, "array<int>")


def encode_token_bytes(tokenizer: Tokenizer) -> Column:
    """Like `encode_token_ids`, but packed as little-endian uint32 bytes, which Spark moves far faster than arrays."""

    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        return _to_binary_array(
            flat_ids.tobytes(),
            _lengths_to_offsets(ids.value_lengths()) * flat_ids.itemsize,
        ).cast(pa.binary())

    return map_text_batches(encode, "binary")


def decode_token_ids(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode arrays of token ids to text, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    labels = pa.concat_arrays([tokenizer.labels, pa.array([b""], pa.large_binary())])

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                yield _decode_batch(batch.slice(start, 1024), labels)

    return F.make_valid_utf8(decode_batches(ids).cast("string"))


def _decode_batch(id_lists: pa.ListArray, labels: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(labels) - 1
    data, label_offsets = _flatten_strings(
        labels.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    return _to_binary_array(
        data, label_offsets[_lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
    ).cast(pa.binary())


@cache
def _compile_tokenizer(file: bytes, special_as_text: bool) -> Tokenizer:
    config = json.loads(file)
    _check_supported(config)
    vocabulary = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    labels = {
        token_id: bytes(map(alphabet.__getitem__, token))
        for token, token_id in vocabulary.items()
    }
    labels |= {
        added["id"]: added["content"].encode() for added in config["added_tokens"]
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    special_ids = [
        added["id"]
        for added in config["added_tokens"]
        if not (added["special"] and special_as_text)
    ]
    special_tokens = {labels[token_id]: token_id for token_id in special_ids}
    return Tokenizer(
        [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
        merges,
        special_tokens,
        character_classes(),
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            added[flag]
            for added in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or not _byte_alphabet().keys() <= model["vocab"].keys()
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths.to_numpy(), dtype=np.int64)])


def _flatten_strings(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit each string."""
    binary_array = strings.cast(pa.large_binary())
    if not len(binary_array):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
