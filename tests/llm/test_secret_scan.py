"""Tests for the character network, its decision threshold and the secret scan. All keys and passwords are synthetic."""

from __future__ import annotations

import random
import re
from string import ascii_letters, digits

import numpy as np
import pytest
from pyspark.sql import functions as F

from ninefold.llm.character_network import CharacterNetwork, Finding
from ninefold.llm.fitting import sigmoid
from ninefold.llm.queries import secret_report
from ninefold.llm.secret_scan import (
    BASE_KINDS,
    CONTEXT_CHARS,
    SecretModel,
    find_recall_threshold,
    train_secret_model,
    with_secrets,
)
from ninefold.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    generate_random_texts,
)
from tests.support import assert_same_rows

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def generate_findings(count: int, seed: int) -> list[tuple[str, str, str, bool]]:
    """Generate labelled findings. Random strings are secrets unless preceded by ``build``; identifiers never are."""
    rng, rows = random.Random(seed), []
    for kind in rng.choices(["key", "build", "name"], k=count):
        context = generate_prose(20, rng.getrandbits(32))
        identifier = "_".join(re.findall(r"\w+", context)[:5]) + "_v2x"
        value = (
            identifier
            if kind == "name"
            else "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
        )
        before = context + (" build " if kind == "build" else " ")
        rows.append(
            (
                before[-CONTEXT_CHARS:],
                value,
                f" {context}"[:CONTEXT_CHARS],
                kind == "key",
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "value", None, False),
        ("a", None, "b", True),
        ("a", "", "b", False),
        ("a", "b", "c", None),
    ] * 2
    return train_secret_model(
        create_small_df(
            spark, generate_findings(3000, seed=0) + edge_cases, FINDINGS_SCHEMA
        ),
        recall=0.98,
    )


def test_gradients_match_finite_differences():
    network = CharacterNetwork()
    rows = generate_findings(6, seed=1)
    for name, weight in vars(network).items():
        if isinstance(weight, np.ndarray):
            setattr(network, name, weight.astype(float))
    findings = [Finding(*row[:3]) for row in rows]
    labels = np.array([row[3] for row in rows])

    def compute_loss() -> float:
        return np.logaddexp(0, network.log_odds(findings) * (1 - 2 * labels)).mean()

    for weight, gradient in zip(network.weights, network.gradients(findings, labels)):
        loss_before = compute_loss()
        perturbation = np.random.default_rng(0).normal(0, 1e-8, weight.shape)
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_batched_scores_match_individual_scores_for_any_length():
    findings = [
        Finding("", "", ""),
        Finding("é", "aB3" * 50_000, "x"),
        Finding("key=", "Zz9", "\n"),
    ]
    individual_scores = [
        CharacterNetwork().log_odds([finding])[0] for finding in findings
    ]
    assert CharacterNetwork().log_odds(findings * 2) == pytest.approx(
        individual_scores * 2, abs=1e-3
    )


def test_threshold_meets_target_recall():
    scores = np.array([-3.0, 0.0, 1.0, 2.0])
    assert find_recall_threshold(scores, np.array([0, 1, 1, 248]), recall=0.99) == 1.0
    assert (
        find_recall_threshold(scores, np.array([0, 1, 1, 50]), recall=0.99) == -np.inf
    )


def test_classifies_unseen_findings_by_value_and_context(model):
    rows = generate_findings(1500, seed=2)
    log_odds = model.network.log_odds([Finding(*row[:3]) for row in rows])
    is_secret = np.array([row[3] for row in rows])
    predicted = log_odds >= model.threshold
    assert predicted[is_secret].mean() >= 0.97 and predicted[~is_secret].mean() <= 0.02
    assert (
        np.abs(sigmoid(model.slope * log_odds + model.intercept) - is_secret).mean()
        < 0.05
    )


def test_training_uses_all_rows_of_large_input_and_is_independent_of_partitioning(
    spark,
):
    findings_df = create_small_df(
        spark, generate_findings(48_000, seed=3), FINDINGS_SCHEMA
    )
    # Pick the finding that hash-based sampling would select last.
    last_row = (
        findings_df.filter("pmod(hash(value), 4) != 0")
        .orderBy(F.xxhash64(*findings_df.columns).desc())
        .first()
    )
    train_dfs = (
        findings_df,
        findings_df.repartition(3),
        findings_df.filter(F.col("value") != last_row.value),
    )
    full_model, repartitioned_model, model_without_last = map(
        train_secret_model, train_dfs
    )
    assert np.array_equal(full_model.network.hidden, repartitioned_model.network.hidden)
    assert not np.array_equal(
        full_model.network.hidden, model_without_last.network.hidden
    )

    rows = generate_findings(1500, seed=2)
    predicted = (
        full_model.network.log_odds([Finding(*row[:3]) for row in rows])
        >= full_model.threshold
    )
    assert (predicted == [row[3] for row in rows]).mean() >= 0.98


def test_network_detects_spans_in_addition_to_base_spans(spark, model):
    key = "q7ZrT2mXv9LbK4wNc8YdH3sF"
    filler = generate_prose(12)
    text = f"😀 token: abcdef {filler} {key} {filler} build {key} {filler} thing_of_the_ering_v2x {filler}"
    result = with_secrets(documents(spark, [(1, text)]), model).first()
    matches = [(span.kind, text[span.start : span.end]) for span in result.spans]
    assert matches == [("assign", "token: abcdef"), ("opaque", key)]
    assert result.redacted == text.replace("token: abcdef", "[ASSIGN]").replace(
        key, "[OPAQUE]", 1
    )


def test_base_spans_match_reference_regexes(spark):
    fragments = ["ToKen", "api_key", "passwd", "ſecret", "=", ":", " ", '"']
    fragments += ["AKIA", "Z9" * 4, "0f" * 6, "abc", "é", "😀", "\n"]
    texts = generate_random_texts(fragments, 5000, 14)
    accept_all_model = SecretModel(CharacterNetwork(), threshold=-np.inf)
    for row in with_secrets(
        documents(spark, enumerate(texts)), accept_all_model
    ).collect():
        expected = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, row.text)
            if len(match[group]) >= min_length
        ]
        assert [span[:3] for span in row.spans if span.kind in BASE_KINDS] == sorted(
            expected, key=lambda span: span[1]
        )


def test_finds_no_secrets_in_edge_case_rows(odd_docs, no_docs, model):
    scanned_df = with_secrets(odd_docs, model).select("doc_id", "redacted", "spans")
    assert_same_rows(scanned_df, [(*row, []) for row in EDGE_CASE_ROWS])
    assert with_secrets(no_docs, model).collect() == []


def test_reports_only_base_kinds_without_labelled_findings(spark):
    docs_df = documents(spark, [(1, f"secret={'0a' * 12} q7ZrT2mXv9LbK4wNc8YdH3sF")])
    report_df = secret_report(
        docs_df, create_small_df(spark, [], FINDINGS_SCHEMA)
    ).drop("base_sha256")
    assert_same_rows(report_df, [(1, 1, 0, 1, "assign:0:31,hex:7:31")])
