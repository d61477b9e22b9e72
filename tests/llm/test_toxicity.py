"""Folding, matching and learning. The insults are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ninefold.llm.folding import TextNormalizer
from ninefold.llm.queries import toxicity_scores
from ninefold.llm.toxicity import (
    ALLOWLIST_PHRASES,
    Lexicon,
    TermMatcher,
    fit_lexicon,
    with_toxicity,
)
from ninefold.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOTS!!",
        "1d10t5",
        "!d!ots$$$",
        "ìdіоtѕ",
        "ｉｄｉｏｔｓ",
        "id​io\xadts",
        "𝐢𝐝𝐢𝐨𝐭𝐬.",
    ],
)
def test_normalizes_obfuscated_spellings(disguised):
    assert TextNormalizer().fold(f"{disguised} 455") == ["idiots"]


def test_matches_words_stems_and_phrases_outside_allowlisted_phrases():
    matcher = TermMatcher(["trash", "loser", "idiot*", "shut up"], ALLOWLIST_PHRASES)
    assert (
        matcher.densities(
            "A trash can, trash bags, an idiot-proof closer, trashy losers."
        )
        == {}
    )
    densities = matcher.densities("Shut\nup, idiotic 1oser: trash trash can trash")
    assert densities == pytest.approx(
        {
            "shut up": 100 / 108,
            "idiot*": 100 / 108,
            "loser": 100 / 108,
            "trash": 200 / 108,
        }
    )


def test_single_match_scores_lower_in_longer_text(spark):
    docs_df = documents(
        spark,
        enumerate(f"{generate_prose(num_words)} moron" for num_words in (5, 200, 5000)),
    )
    short_score, medium_score, long_score = (
        row.score
        for row in sorted(with_toxicity(docs_df, Lexicon({"moron": 6.0})).collect())
    )
    assert short_score > 0.5 > medium_score > long_score


def test_learned_stem_matches_unseen_words(spark):
    rng = random.Random(0)
    insults = [
        " ".join(f"zorbak{rng.randrange(999)}x" for _ in range(3)) * (i % 8 == 0)
        for i in range(240)
    ]
    train_df = documents(
        spark,
        [
            (i, f"{generate_prose(100, seed=i)} {words}")
            for i, words in enumerate(insults)
        ],
    )
    labels_df = create_small_df(
        spark,
        [(i, int(bool(words))) for i, words in enumerate(insults)],
        "doc_id long, toxic int",
    )
    test_df = documents(
        spark,
        [
            (0, generate_prose(100, seed=999)),
            (1, generate_prose(100, seed=998) + " Z0RBAKING zorbaker zоrbaks"),
        ],
    )
    lexicon = fit_lexicon(train_df, labels_df, max_labels=200)
    assert [
        row.score >= 0.5 for row in sorted(with_toxicity(test_df, lexicon).collect())
    ] == [False, True]


def test_learns_term_that_also_occurs_in_long_non_toxic_texts(spark):
    toxic_texts = [
        f"{generate_prose(60, seed=i)} zorbak zorbak zorbak" for i in range(20)
    ]
    non_toxic_texts = [
        (
            f"{generate_prose(2000, seed=i)} zorbak"
            if i % 2
            else generate_prose(60, seed=i)
        )
        for i in range(20, 100)
    ]
    labels_df = create_small_df(
        spark, [(i, int(i < 20)) for i in range(100)], "doc_id long, toxic int"
    )
    lexicon = fit_lexicon(
        documents(spark, enumerate(toxic_texts + non_toxic_texts)), labels_df
    )
    test_df = documents(
        spark,
        [
            (0, f"{generate_prose(2000, seed=999)} zorbak"),
            (1, generate_prose(60, seed=998) + " zorbak" * 3),
        ],
    )
    assert [
        row.score >= 0.5 for row in sorted(with_toxicity(test_df, lexicon).collect())
    ] == [False, True]


def test_false_positive_rate_and_recall_on_held_out_documents(
    spark, medium_data, labels
):
    pdf = (
        toxicity_scores(spark, medium_data)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (pdf.predicted == (pdf.score >= 0.5)).all()
    assert (
        pdf.predicted[pdf.toxic == 0].mean() < 0.02
        and pdf.predicted[pdf.toxic == 1].mean() > 0.6
    )


def test_edge_case_rows_fit_empty_lexicon_and_score_as_non_toxic(
    spark, odd_docs, no_docs
):
    label_rows = [(1, 1), (2, 0), (5, 1), (5, 0), (9, 0), (7, None), (None, 1)]
    labels_df = create_small_df(spark, label_rows, "doc_id long, toxic int")
    assert (
        fit_lexicon(no_docs, labels_df)
        == fit_lexicon(odd_docs, labels_df)
        == Lexicon({})
    )
    rows = with_toxicity(odd_docs, Lexicon({"moron": 6.0})).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert {
        (round(row.score, 3), len(row.toxic_terms), row._scratch) for row in rows
    } == {(0.018, 0, "mine")}
    assert with_toxicity(no_docs, Lexicon({}, exceptions=())).collect() == []
