"""Builders of small corpora. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import tokenizers
from pyspark.sql import DataFrame, SparkSession

from ninefold.llm.bpe import DEFAULT_TOKENIZER
from ninefold.runtime import create_small_df

CLASHING_COLUMNS = (
    "_scratch _salt col component_id count document features fingerprint ids kept label lang_pred length n_words "
    "quality rank redacted score spans start stratum toxic words"
).split()


def generate_prose(num_words: int, seed: int = 0) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = (
        "th er on an re he in ed nd ha at en es of or nt ea ti st ing tion".split()
    )
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12 + 34"),
    (5, "one"),
    (6, "Ünï 語 😀 \0 a\xa0b c <|endoftext|>"),
    (7, generate_prose(60_000, seed=1)),
    (8, "x" * 20_000),
    (9, generate_prose(80, seed=2)),
    (9, generate_prose(80, seed=2)),
    (9, generate_prose(70, seed=3)),
    (10, generate_prose(80, seed=2)),
    (None, generate_prose(90, seed=4)),
    (None, None),
    (-(2**63), "a b c a b c a b c\n\na b\na b\n \n \n"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with all other columns null."""
    padded_rows = [(*row, None, None, None) for row in rows]
    return create_small_df(
        spark,
        padded_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    ).coalesce(2)


def generate_random_texts(
    fragments: Sequence[str], count: int, max_fragments: int
) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@cache
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
