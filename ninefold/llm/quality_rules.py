"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

The cutoffs of all rules tighten together over a grid of steps that is fixed before any label is read, so
every labelled document is holdout data. A step is certified for a stratum if the exact binomial upper
bound on its false rejection rate is within the limit (Angelopoulos et al., "Learn then Test", 2021).
Multiple testing is handled by fixed-sequence testing from lax to strict within each stratum, and by
a Bonferroni correction across strata. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ninefold.llm import text_counts as counts
from ninefold.llm.binomial import upper_bound
from ninefold.llm.labels import get_valid_labels
from ninefold.llm.texts import sanitized_text
from ninefold.operators.skew import broadcast_if_small
from ninefold.runtime import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
CUTOFF_STEPS = 32


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``signal`` is past the cutoff on the ``lax`` side.

    ``signal`` is a SQL expression over the columns of `compute_text_statistics`.
    """

    name: str
    signal: str
    lax: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        return self.lax + step * ((self.strict - self.lax) / (CUTOFF_STEPS - 1))

    def first_failed_step(self) -> Column:
        """Return the first step a document fails, or `CUTOFF_STEPS` if it passes them all or its signal is null."""
        steps_passed = (
            F.floor(
                (F.expr(self.signal) - self.lax)
                * ((CUTOFF_STEPS - 1) / (self.strict - self.lax))
            )
            + 1
        )
        return F.greatest(F.least(steps_passed, F.lit(CUTOFF_STEPS)), F.lit(0)).cast(
            "int"
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", lax=1.0, strict=0.05),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", lax=0.8, strict=0.15),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", lax=1.0, strict=0.1
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", lax=0.9, strict=0.3
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", lax=0.5, strict=0.2
    ),
    QualityRule("long_words", "try_divide(word_chars, n_words)", lax=20.0, strict=10.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", lax=1.5, strict=3.0),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | Column = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return each document's text statistics and verdict, with cutoffs certified on ``labels.quality`` (1 is good).

    ``base_failed`` flags texts with fewer than 50 words, including null and empty texts, and texts with over
    half of their words in repeated n-grams. These are never ``kept``. Among a stratum's other good documents,
    the rejection rate is at most ``max_false_rejection``. This holds with ``confidence`` for all strata
    simultaneously, assuming labelled documents are independent samples. ``failed_rule`` names the rule that
    rejected a document, and ``risk_bound`` is the upper bound on its stratum's false rejection rate.

    A stratum with too few labels to certify any step gets no cutoffs and a null bound. Null is treated as its own
    stratum. Every input row produces one output row, including duplicates and null ids. Other columns are ignored.
    """
    failures = [
        F.struct(rule.first_failed_step().alias("step"), F.lit(rule.name).alias("rule"))
        for rule in rules
    ]
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    statistics = checkpoint(compute_text_statistics(docs, stratum))
    evaluated = statistics.withColumns(
        {"base_failed": F.expr(base_failed), "failure": F.array_min(F.array(*failures))}
    )

    holdout = evaluated.filter("NOT base_failed").join(
        get_valid_labels(labels, "quality"), "doc_id"
    )
    best_steps = certify_steps(
        holdout.select("stratum", "label", "failure.step"),
        max_false_rejection,
        confidence,
    )
    # A digest join key is null-safe and gives the lookup rows a fixed width, so their count determines their size.
    join_key = F.unhex(F.md5(F.to_json(F.struct("stratum")))).alias("digest")
    lookup = broadcast_if_small(
        checkpoint(best_steps.select(join_key, "step", "risk_bound"))
    )

    failed_rule = F.when(F.col("failure.step") <= F.col("step"), F.col("failure.rule"))
    return (
        evaluated.select("*", join_key)
        .join(lookup, "digest", "left")
        .select(
            *statistics.columns,
            "base_failed",
            (~F.col("base_failed") & failed_rule.isNull()).alias("kept"),
            failed_rule.alias("failed_rule"),
            "risk_bound",
            F.struct(
                *(rule.cutoff(F.col("step")).alias(rule.name) for rule in rules)
            ).alias("cutoffs"),
        )
    )


def compute_text_statistics(docs: DataFrame, stratum: str | Column) -> DataFrame:
    """Return ``doc_id``, ``stratum`` and the counts used by the rules, computed in one pass over the texts."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    return (
        docs.select("doc_id", stratum, sanitized_text())
        .toDF("doc_id", "stratum", "text")
        .withColumns(
            {"words": counts.extract_words(text), "lines": counts.extract_lines(text)}
        )
        .withColumn("windows", counts.sorted_ngrams(words, REPEAT_WINDOW))
        .select(
            "doc_id",
            "stratum",
            counts.count_items(words).alias("n_words"),
            counts.total_length(words).alias("word_chars"),
            counts.count_characters(text, counts.SYMBOL_PATTERN).alias("n_symbols"),
            counts.count_duplicates(lines).alias("n_dup_lines"),
            counts.count_words_in_repeated_ngrams(
                F.col("windows"), REPEAT_WINDOW
            ).alias("n_repeat_words"),
            counts.count_items(lines).alias("n_lines"),
            counts.count_characters(text, counts.UPPERCASE_PATTERN).alias("n_capitals"),
            counts.count_characters(text, counts.EXCLAMATION_PATTERN).alias(
                "n_exclamations"
            ),
        )
    )


def certify_steps(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Select the best certified step for each stratum, as ``stratum, step, risk_bound``.

    ``holdout`` contains the ``stratum``, ``label`` and first failed ``step`` of each labelled document.
    The guarantee holds for all certified steps simultaneously, so any of them is valid. The step that
    misclassifies the fewest labelled documents is selected, with ties broken in favour of the laxest.
    Strata with no certified step are omitted.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the false rejection limit and the confidence must lie between 0 and 1"
        )
    label_counts = F.expr("count_if(label = 1) AS good"), F.expr(
        "count_if(label = 0) AS bad"
    )
    histogram = checkpoint(holdout.groupBy("stratum", "step").agg(*label_counts))
    strata = histogram.groupBy("stratum").agg(
        F.sum("good").alias("all_good"),
        F.map_from_entries(
            F.collect_list(F.struct("step", F.struct("good", "bad")))
        ).alias("by_step"),
    )
    alpha_per_stratum = (1 - confidence) / max(strata.count(), 1)

    cumulative_window = Window.partitionBy("stratum").orderBy("step")
    step_counts = F.try_element_at("by_step", "step")
    rejected_counts = {
        label: F.sum(F.zeroifnull(step_counts[label])).over(cumulative_window)
        for label in ("good", "bad")
    }
    # The bound never decreases as the cutoffs tighten, so the filter stops each test sequence at its first failure.
    certified = (
        strata.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(CUTOFF_STEPS - 1)))
        )
        .withColumns(rejected_counts)
        .withColumn(
            "risk_bound",
            upper_bound(F.col("good"), F.col("all_good"), alpha_per_stratum),
        )
        .filter(F.col("risk_bound") <= max_false_rejection)
    )
    best = F.expr("min(struct(good - bad AS net_errors, step, risk_bound)) AS best")
    return (
        certified.groupBy("stratum")
        .agg(best)
        .select("stratum", "best.step", "best.risk_bound")
    )
