"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length one to three, with spaces marking word boundaries.
Each document is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ninefold.llm.texts import (
    limit_arrow_batch_size,
    map_texts,
    temp_column_name,
    iter_text_slices,
    sanitized_text,
    with_column_evaluated_once,
    with_struct_fields,
)
from ninefold.llm.word_splitting import LETTER, character_classes, to_code_points

UNDETERMINED = "und"
MIN_SCORE = 0.2

_MAX_LANGUAGES = 2000
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARACTERS_PER_CHUNK = 1 << 18


class LanguageProfiles:
    """Each language's n-grams, ranked by descending frequency. An n-gram's code points are packed into one integer."""

    def __init__(
        self,
        profiles: Mapping[str, Sequence[int]],
        profile_size: int,
        doc_profile_size: int,
        is_letter: np.ndarray,
    ) -> None:
        self.languages = sorted(profiles)
        self._penalty = profile_size
        self._document_size = doc_profile_size
        self._is_letter = is_letter
        # The maximum int64 is a sentinel for n-grams that appear in no profile.
        self._grams = np.array(
            sorted({np.iinfo(np.int64).max}.union(*profiles.values()))
        )
        self._ranks = np.full(
            (len(self._grams), len(profiles)), profile_size + doc_profile_size, np.int32
        )
        for column, language in enumerate(self.languages):
            self._ranks[np.searchsorted(self._grams, profiles[language]), column] = (
                range(len(profiles[language]))
            )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score: 1 minus the out-of-place distance normalized by its maximum."""
        ngrams, counts = count_ngrams(text, self._is_letter)
        if not (len(ngrams) and self.languages):
            return UNDETERMINED, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_size]]
        indices = np.searchsorted(self._grams, doc_profile)
        ranks = self._ranks[np.where(self._grams[indices] == doc_profile, indices, -1)]
        distances = np.minimum(
            np.abs(ranks - np.arange(len(doc_profile))[:, None]), self._penalty
        ).sum(axis=0)
        return self.languages[distances.argmin()], 1 - int(distances.min()) / (
            self._penalty * len(doc_profile)
        )


def fit_language_profiles(
    docs_df: DataFrame, profile_size: int = 1000, doc_profile_size: int = 300
) -> LanguageProfiles:
    """Fit a profile of the top ``profile_size`` n-grams for each non-null ``lang``, counted over all of its texts.

    Documents are later compared by their top ``doc_profile_size`` n-grams. Counts are pre-aggregated before the
    shuffle, so a dominant language causes no skew. Ties are broken by shorter n-gram, then by code points.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    is_letter = character_classes() == LETTER
    labelled_df = docs_df.filter(F.col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams_by_language, is_letter=is_letter),
        "lang string, gram long, n long",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    ngrams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = (
        ranked_df.filter(F.col("rank") <= profile_size)
        .groupBy("lang")
        .agg(ngrams_by_rank)
        .take(_MAX_LANGUAGES + 1)
    )
    if len(profiles) > _MAX_LANGUAGES:
        raise ValueError(f"the lang column has over {_MAX_LANGUAGES} different values")
    return LanguageProfiles(dict(profiles), profile_size, doc_profile_size, is_letter)


def with_language(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the text alone.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if ``profiles`` has no
    languages. Ties are broken by language name. Each row is classified independently.
    """
    return with_struct_fields(docs_df, _predict_language(profiles))


def filter_by_language(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all fitted languages. Texts without letters or in an unknown script are dropped.
    If no languages were fitted and none are requested, classification is skipped and all texts with a letter are kept.
    """
    if languages is None and not profiles.languages:
        return docs_df.filter(sanitized_text().rlike(r"\p{L}"))
    prediction_col = temp_column_name(docs_df)
    is_target_language = F.col(prediction_col).lang_pred.isin(
        list(profiles.languages if languages is None else languages)
    )
    scored_df = with_column_evaluated_once(
        docs_df, prediction_col, _predict_language(profiles)
    )
    return scored_df.filter(
        is_target_language & (F.col(prediction_col).score >= min_score)
    ).drop(prediction_col)


def count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the text's lowercased words in ascending order, and their counts."""
    code_points = to_code_points(f" {text.lower()}  ")
    chunk_counts = []
    for start in range(0, len(code_points) - 2, _CHARACTERS_PER_CHUNK):
        chunk = code_points[start : start + _CHARACTERS_PER_CHUNK + 2].astype(np.int64)
        letter_mask = is_letter[chunk]
        letters = np.where(letter_mask, chunk, _SPACE)
        bigrams = letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | letters[2:]
        letter_indices = np.flatnonzero(letter_mask[1:-1])
        chunk_ngrams = [
            letters[1:-1][letter_indices],
            bigrams[letter_mask[:-2] | letter_mask[1:-1]],
            trigrams[letter_indices],
        ]
        chunk_counts.append(np.unique(np.concatenate(chunk_ngrams), return_counts=True))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    distinct_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return distinct_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _predict_language(profiles: LanguageProfiles) -> Column:
    return map_texts(profiles.identify, "struct<lang_pred: string, score: double>")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch], is_letter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language)).to_pylist()
            ngrams, counts = count_ngrams(" ".join(texts), is_letter)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )
