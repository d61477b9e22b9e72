"""Length-normalized toxicity scoring with a weighted lexicon, matched against normalized text with Aho-Corasick.

A term is a word, a phrase, or a stem such as ``idiot*``. The lexicon can be handwritten or learned:
Spark selects the words and stems most associated with toxic labels, and logistic regression fits their weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ninefold.llm.fitting import Adam, sigmoid
from ninefold.llm.folding import TextNormalizer
from ninefold.llm.labels import sample_by_hash, sample_labelled_texts
from ninefold.llm.texts import map_texts, with_struct_fields
from ninefold.runtime import checkpoint

MIN_TOXIC_SCORE = 0.5

# Benign phrases containing a word that can be an insult in other contexts.
ALLOWLIST_PHRASES = (
    "april fool*",
    "circus clown*",
    "clown fish",
    "dumb waiter*",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag*",
    "trash can",
)

# Added to every word count so that a single match cannot dominate the score of a short text.
_SMOOTHING_WORDS = 100

_STEM_LENGTHS = (5, 6, 7)
_SPARSITY, _RIDGE, _FITTING_STEPS = 0.1, 0.01, 400


@dataclass(frozen=True)
class Lexicon:
    """Linear model: a text's log odds are ``bias`` plus each term's weight times its matches per 100 words."""

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: tuple[str, ...] = ALLOWLIST_PHRASES


class TermMatcher:
    """Matches terms and allowlisted phrases with one automaton, ignoring terms inside an allowlisted phrase."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for entry, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            if words := self._folder.fold(entry):
                pattern = f" {' '.join(words)}{'' if entry.endswith('*') else ' '}"
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[str, float]:
        """Return the smoothed frequency, in matches per 100 words, of each term found in the text."""
        words = self._folder.fold(text)
        normalized = f" {' '.join(words)} "
        matches = list(self._automaton.iter(normalized)) if len(self._automaton) else []
        # A span runs from the space before the match's first word to the space after its last.
        spans = [
            (end_index + 1 - length, normalized.index(" ", end_index), term)
            for end_index, (length, term) in matches
        ]
        allowlisted = {
            position
            for start, end, term in spans
            if term is None
            for position in range(start, end)
        }
        counts = Counter(
            term
            for start, end, term in spans
            if term and not {start, end - 1} <= allowlisted
        )
        return _term_frequencies(counts, len(words))


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and the sorted ``toxic_terms`` found in it.

    Rows are scored independently. Texts with no matches, including null and empty ones, score ``sigmoid(bias)``.
    """
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

    def score_text(text: str) -> tuple[float, list[str]]:
        frequencies = matcher.densities(text)
        log_odds = lexicon.bias + sum(
            lexicon.weights[term] * frequency for term, frequency in frequencies.items()
        )
        return float(sigmoid(log_odds)), sorted(frequencies)

    return with_struct_fields(
        docs, map_texts(score_text, "struct<score: double, toxic_terms: array<string>>")
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = ALLOWLIST_PHRASES,
    max_labels: int = 20_000,
    max_terms: int = 1000,
) -> Lexicon:
    """Learn up to ``max_terms`` terms and their weights from a sample of ``max_labels`` rows of ``labels.toxic``.

    Texts are deduplicated, and null or conflicting labels are ignored. If either class has no
    examples, the lexicon is empty and flags nothing as toxic.
    """
    exceptions = tuple(exceptions)
    deduped = checkpoint(
        sample_labelled_texts(docs, labels, "toxic", max_labels).distinct()
    )
    examples = checkpoint(sample_by_hash(deduped, ["text", "label"], max_labels))
    class_counts = dict(examples.groupBy("label").count().collect())
    terms = (
        _select_terms(
            examples, toxic=class_counts[1], harmless=class_counts[0], limit=max_terms
        )
        if len(class_counts) == 2
        else []
    )
    if not terms:
        return Lexicon({}, exceptions=exceptions)

    matcher = TermMatcher(terms, exceptions)
    term_index = {term: index for index, term in enumerate(terms)}
    features = map_texts(
        lambda text: [
            (term_index[term], frequency)
            for term, frequency in matcher.densities(text).items()
        ],
        "array<struct<term: int, density: float>>",
    )
    # Sort the examples by hash so that the fitted weights are reproducible across runs.
    table = examples.select(
        "label", features.alias("features"), F.xxhash64("text", "label").alias("lot")
    ).toArrow()
    table = table.sort_by("lot")
    sparse_features = table["features"].combine_chunks()
    rows, (columns, values) = (
        sparse_features.value_parent_indices(),
        sparse_features.flatten().flatten(),
    )
    weights, bias = _fit_weights(
        *(array.to_numpy() for array in (rows, columns, values, table["label"])),
        len(terms),
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )


def _term_frequencies(counts: Mapping[str, int], num_words: int) -> dict[str, float]:
    return {
        term: 100 * count / (num_words + _SMOOTHING_WORDS)
        for term, count in counts.items()
    }


def _select_terms(
    examples: DataFrame, toxic: int, harmless: int, limit: int
) -> list[str]:
    """Select the most informative words and stems among those at least ten times as frequent in toxic texts.

    Uses term frequency rather than document frequency, because a long non-toxic text contains almost any word once.
    """
    normalizer = TextNormalizer()

    def extract_terms(text: str) -> list[tuple[str, float]]:
        words = normalizer.fold(text)
        stems = [
            f"{word[:length]}*"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) >= length
        ]
        return list(_term_frequencies(Counter(words + stems), len(words)).items())

    term_stats = (
        examples.select(
            "label",
            F.inline(
                map_texts(extract_terms, "array<struct<term: string, density: float>>")
            ),
        )
        .groupBy("term")
        .agg(
            F.sum("label").alias("toxic_texts"),
            (F.expr("sum(label * density)") / toxic).alias("toxic"),
            (F.expr("sum((1 - label) * density) + 0.5") / harmless).alias("harmless"),
        )
    )
    candidates = term_stats.filter("toxic_texts >= 2 AND toxic >= 10 * harmless")
    return [
        row.term
        for row in candidates.orderBy(
            F.expr("toxic * ln(toxic / harmless)").desc(), "term"
        ).take(limit)
    ]


def _fit_weights(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_terms: int,
) -> tuple[np.ndarray, float]:
    """Fit a sparse logistic regression with non-negative weights, so that redundant terms drop to zero."""
    weights, bias = np.zeros(num_terms), np.zeros(1)
    optimizer = Adam([weights, bias])
    for learning_rate in np.linspace(0.2, 0, _FITTING_STEPS):
        errors = (
            sigmoid(bias + np.bincount(rows, values * weights[columns], len(labels)))
            - labels
        )
        gradients = (
            np.bincount(columns, values * errors[rows], num_terms)
            + _SPARSITY
            + _RIDGE * weights
        )
        optimizer.step([gradients, errors.sum()], learning_rate)
        np.maximum(weights, 0, out=weights)
    return weights, bias.item()
