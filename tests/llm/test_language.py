"""Tests for rank-order language profiles: parity with a pure-Python reference and held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ninefold.llm.language import (
    filter_by_language,
    fit_language_profiles,
    with_language,
)
from ninefold.llm.queries import language_predictions
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, group_rows, read_rows

INDICES_WITH_LETTERS = [
    i for i, (_, text) in enumerate(EDGE_CASE_ROWS) if any(map(str.isalpha, text or ""))
]


@pytest.fixture(scope="module")
def profiles(docs):
    return fit_language_profiles(docs)


def reference_profile(text: str, size: int) -> list[str]:
    ngram_counts = Counter()
    for word, count in Counter(re.findall(r"[^\W\d_]+", text.lower())).items():
        for ngram in (
            f" {word} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(word) + 3 - n)
        ):
            ngram_counts[ngram] += count
    return sorted(
        ngram_counts.keys() - {" "},
        key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram),
    )[:size]


def test_predictions_match_reference_out_of_place_distance(medium_data, profiles):
    rows = read_rows(medium_data, "documents")
    ranks_by_lang = {
        lang: {
            ngram: rank
            for rank, ngram in enumerate(
                reference_profile(" ".join(row["text"] for row in group), 1000)
            )
        }
        for (lang,), group in group_rows(rows, "lang").items()
    }
    for text in [
        *(row["text"] for row in rows[:50]),
        " ".join(row["text"] for row in rows[:300]),
    ]:
        profile = list(enumerate(reference_profile(text, 300)))
        distance, lang = min(
            (
                sum(
                    abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else 1000
                    for rank, ngram in profile
                ),
                lang,
            )
            for lang, lang_ranks in ranks_by_lang.items()
        )
        assert profiles.identify(text) == (
            lang,
            pytest.approx(1 - distance / (1000 * len(profile))),
        )


def test_accuracy_on_held_out_documents(spark, medium_data, docs):
    pdf = (
        language_predictions(spark, medium_data)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .toPandas()
    )
    assert (
        0.3 < pdf.held_out.mean() < 0.37
        and (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.99
    )


def test_only_edge_case_rows_without_letters_are_undetermined(odd_docs, profiles):
    rows = with_language(odd_docs, profiles).collect()
    assert [
        i for i, row in enumerate(rows) if row.lang_pred in profiles.languages
    ] == INDICES_WITH_LETTERS
    assert {
        (row.lang_pred, row.score)
        for i, row in enumerate(rows)
        if i not in INDICES_WITH_LETTERS
    } == {("und", 0.0)}


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, profiles):
    docs_df = documents(
        spark,
        enumerate(
            ["the thing is that", "und die der nicht", "это другой язык", "1234", None]
        ),
    )
    assert_same_rows(filter_by_language(docs_df, profiles), docs_df.take(2))
    assert_same_rows(
        filter_by_language(docs_df, profiles, ["de"]).select("doc_id"), [(1,)]
    )


def test_filter_with_empty_profiles_keeps_all_texts_with_letters(odd_docs):
    rows = odd_docs.collect()
    empty_profiles = fit_language_profiles(odd_docs)
    assert empty_profiles.identify("words") == ("und", 0.0)
    assert_same_rows(
        filter_by_language(odd_docs, empty_profiles),
        [rows[i] for i in INDICES_WITH_LETTERS],
    )


def test_language_ties_are_broken_alphabetically(spark):
    tied_df = documents(spark, [(1, "same words")]).withColumn(
        "lang", F.explode(F.lit(["zz", "aa"]))
    )
    assert fit_language_profiles(tied_df).identify("same words") == ("aa", 1.0)
