"""Detect keys, tokens and passwords: regexes find candidates, and a character-level network scores each in context.

The network is trained on labelled findings. A holdout set calibrates its scores into probabilities (Platt,
"Probabilistic Outputs for Support Vector Machines", 1999) and sets the threshold for a target recall.
"""

from __future__ import annotations

import copy
import math
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ninefold.llm.character_network import CharacterNetwork, Finding
from ninefold.llm.fitting import Adam, sigmoid
from ninefold.llm.spans import SPAN_FIELDS, Span, sort_spans, redact
from ninefold.llm.texts import ddl_to_arrow_type, map_text_batches, with_struct_fields
from ninefold.runtime import checkpoint_with_metric

CONTEXT_CHARS = 24

# Matches of these kinds are always reported. Other kinds must reach the model's threshold.
BASE_KINDS = ("assign", "access", "hex")

# In each pattern, group 1 captures the value that the network scores.
_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "credential": r"""(?i:bearer |basic |(?:auth|credentials?|key|pass(?:word|wd|phrase)?|pwd)["']? *[:=] *["']?)"""
    r"""([^\s"',;]{8,})""",
    "url_password": r"://[^\s/:@]+:([^\s/@]+)@",
    "opaque": r"([A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9+/_-]{8,})*={0,2})",
}
KINDS = tuple(_PATTERNS)

_MIN_ASSIGNED_LENGTH = 6
_NON_WORD_PATTERN = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")
_HOLDOUT_FOLDS = 4
_MAX_TRAINING_VALUE_LENGTH = 4096
_TRAINING_PHASES = 4
_LEARNING_RATE = 0.015
_BINS_PER_LOG_ODDS = 20
_MAX_LOG_ODDS = 100


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier. ``threshold`` is the minimum raw log odds; ``slope`` and ``intercept`` calibrate scores."""

    network: CharacterNetwork
    slope: float = 0.0
    intercept: float = 0.0
    threshold: float = np.inf


def train_secret_model(
    findings: DataFrame, recall: float = 0.99, shard_findings: int = 8_000
) -> SecretModel:
    """Train a model on ``before, value, after, is_secret`` rows: a candidate, its surrounding text, and its label.

    A quarter of the values are held out. The network is trained on all remaining values of up to 4,096 characters,
    in shards of about ``shard_findings`` rows, and calibrated on the full holdout set. The threshold is chosen so
    that an unseen secret reaches it with probability at least ``recall``, and is capped at even odds.

    Rows with a null value or label are dropped, as are duplicates. If either split lacks one of the two
    classes, the returned model rejects every candidate and assigns each a probability of 0.5.
    """
    if not 0 < recall < 1:
        raise ValueError("the recall must lie between 0 and 1")
    cleaned = findings.selectExpr(
        f"right(ifnull(before, ''), {CONTEXT_CHARS}) AS before",
        "value",
        f"left(ifnull(after, ''), {CONTEXT_CHARS}) AS after",
        "boolean(is_secret) AS is_secret",
    )
    is_holdout = F.pmod(F.hash("value"), F.lit(_HOLDOUT_FOLDS)) == 0
    is_train = ~is_holdout & (F.length("value") <= _MAX_TRAINING_VALUE_LENGTH)
    counts = F.array(F.count_if(is_train), F.count_if(is_train & F.col("is_secret")))
    examples, (train_count, train_secret_count) = checkpoint_with_metric(
        cleaned.dropna().distinct(), counts
    )
    if train_secret_count in (0, train_count):
        return SecretModel(CharacterNetwork())
    network = _fit_network(
        examples.filter(is_train), math.ceil(train_count / shard_findings)
    )

    log_odds, positives, negatives = _score_histogram(
        examples.filter(is_holdout), network
    )
    if not (positives.any() and negatives.any()):
        return SecretModel(network)
    slope, intercept = _calibrate(log_odds, positives, negatives)
    even_odds = -intercept / slope if slope > 0 else np.inf
    return SecretModel(
        network,
        slope,
        intercept,
        min(find_recall_threshold(log_odds, positives, recall), even_odds),
    )


def find_recall_threshold(
    scores: np.ndarray, counts: np.ndarray, recall: float
) -> float:
    """Return the highest of the ascending holdout ``scores`` that an unseen secret reaches with probability ``recall``.

    An unseen secret is equally likely to take any rank among n known ones, so it falls below the k-th lowest
    with probability k / (n + 1). If there are too few secrets, return -inf so that no candidate is rejected.
    """
    rank = int((1 - recall) * (counts.sum() + 1))
    return float(scores[np.searchsorted(np.cumsum(counts), rank)]) if rank else -np.inf


def with_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``spans``, with each secret's ``kind``, ``start``, ``end`` and ``probability``, and the ``redacted`` text.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in `KINDS` order. `BASE_KINDS`
    spans cover the whole match, including the key name; others cover only the value and are omitted if an earlier
    span contains them. Null and empty texts have no spans and pass through unchanged. Rows are scanned independently.
    """
    result_type = f"struct<spans: array<struct<{SPAN_FIELDS}, probability: double>>, redacted: string>"
    arrow_type = ddl_to_arrow_type(result_type)
    scanned = with_struct_fields(
        docs,
        map_text_batches(
            lambda texts: pa.array(_scan(texts, model), arrow_type), result_type
        ),
    )
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))


def find_candidates(text: str, kinds: tuple[str, ...] = KINDS) -> dict[Span, Finding]:
    """Map each candidate span to its network input: the value and its surrounding context."""
    candidates = {}
    for kind in kinds:
        for match in re.finditer(_PATTERNS[kind], text, re.ASCII):
            start, end = match.span(1)
            if (kind == "assign" and end - start < _MIN_ASSIGNED_LENGTH) or (
                kind == "opaque" and not _NON_WORD_PATTERN.search(match[1])
            ):
                continue
            span = Span(kind, *(match.span() if kind in BASE_KINDS else (start, end)))
            candidates[span] = Finding(
                text[max(start - CONTEXT_CHARS, 0) : start],
                match[1],
                text[end : end + CONTEXT_CHARS],
            )
    return candidates


def _scan(texts: pa.Array, model: SecretModel) -> list[tuple[list, str | None]]:
    # Prefilter with Arrow's regex engine, which rules out most text/pattern pairs many times faster than Python.
    match_flags = zip(
        *(
            pc.match_substring_regex(texts, pattern).to_pylist()
            for pattern in _PATTERNS.values()
        )
    )
    strings = texts.to_pylist()
    candidates = [
        find_candidates(
            text, tuple(kind for kind, has_match in zip(KINDS, flags) if has_match)
        )
        for text, flags in zip(strings, match_flags)
    ]
    log_odds = model.network.log_odds(
        [
            finding
            for text_candidates in candidates
            for finding in text_candidates.values()
        ]
    )
    bounds = pairwise(np.cumsum([0, *map(len, candidates)]))
    return [
        _score_and_redact(text, dict(zip(text_candidates, log_odds[start:end])), model)
        for text, text_candidates, (start, end) in zip(strings, candidates, bounds)
    ]


def _score_and_redact(
    text: str, log_odds: dict[Span, float], model: SecretModel
) -> tuple[list, str | None]:
    reported, max_end = [], 0
    for span in sort_spans(log_odds, KINDS):
        if span.kind in BASE_KINDS or (
            log_odds[span] >= model.threshold and span.end > max_end
        ):
            reported.append(span)
            max_end = max(max_end, span.end)
    spans = [
        (*span, float(sigmoid(model.slope * log_odds[span] + model.intercept)))
        for span in reported
    ]
    return spans, redact(text, reported) if reported else None


def _fit_network(findings: DataFrame, num_shards: int) -> CharacterNetwork:
    """Train with local SGD: each phase trains replicas in parallel on a subset of shards and averages their weights.

    See Stich, "Local SGD Converges Fast and Communicates Little", 2019. Every shard is used, and the result
    does not depend on how the findings are partitioned.
    """
    network = CharacterNetwork()
    num_groups = min(num_shards, _TRAINING_PHASES)
    shard = F.pmod(
        F.xxhash64(*findings.columns),
        F.lit(num_groups * math.ceil(num_shards / num_groups)),
    )
    for phase, learning_rates in enumerate(
        pairwise(np.linspace(_LEARNING_RATE, 0, _TRAINING_PHASES + 1))
    ):
        phase_df = findings.withColumn("shard", shard).filter(
            F.col("shard") % num_groups == phase % num_groups
        )
        network.load(_train_and_average_weights(phase_df, network, *learning_rates))
    return network


def _train_and_average_weights(
    findings: DataFrame, base_network: CharacterNetwork, start_lr: float, end_lr: float
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        network = copy.deepcopy(base_network)
        rows = shard.sort_by([(name, "ascending") for name in shard.column_names])
        examples = list(
            map(Finding, *(rows[name].to_pylist() for name in Finding._fields))
        )
        network.train(examples, rows["is_secret"].to_numpy(), start_lr, end_lr)
        weights = np.concatenate(
            [weight.ravel() for weight in network.weights], dtype=float
        )
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    shard_weights = findings.groupBy("shard").applyInArrow(
        train_shard, "place bigint, weight double"
    )
    # Average as decimals so that the result does not depend on summation order.
    mean_weights = shard_weights.groupBy("place").agg(
        F.expr("double(avg(CAST(weight AS decimal(24, 12)))) AS weight")
    )
    return mean_weights.toArrow().sort_by("place")["weight"].to_numpy()


def _score_histogram(
    findings: DataFrame, network: CharacterNetwork
) -> tuple[np.ndarray, ...]:
    """Return ascending log odds, floored into a few thousand bins, with each bin's positive and negative counts."""

    @F.arrow_udf("double")
    def score_and_bin(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        log_odds = network.log_odds(
            list(map(Finding, before.to_pylist(), value.to_pylist(), after.to_pylist()))
        )
        bin_indices = np.floor(
            log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS) * _BINS_PER_LOG_ODDS
        )
        return pa.array(bin_indices / _BINS_PER_LOG_ODDS)

    scored = findings.select(
        score_and_bin(*Finding._fields).alias("log_odds"), "is_secret"
    )
    bins = scored.groupBy("log_odds").agg(
        F.count_if("is_secret"), F.count_if(~F.col("is_secret"))
    )
    return tuple(
        column.to_numpy() for column in bins.toArrow().sort_by("log_odds").columns
    )


def _calibrate(
    log_odds: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep them finite when the classes are separable."""
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    params = np.array([1.0, 0.0])
    optimizer = Adam([params])
    for learning_rate in np.linspace(0.05, 0, 1000):
        errors = (positives + negatives) * sigmoid(
            params[0] * log_odds + params[1]
        ) - targets
        optimizer.step([np.array([errors @ log_odds, errors.sum()])], learning_rate)
    return params[0].item(), params[1].item()
