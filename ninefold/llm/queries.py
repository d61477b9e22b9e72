"""Queries that run each operator on full source tables and report one row per document, piece or neighbour.

Large results, such as token ids and spans, are reported as digests that are cheap to store and compare.
Models are trained on all but one fold of the documents, and ``held_out`` flags that fold for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ninefold.llm import personal_data, secret_scan
from ninefold.llm.bpe import (
    decode_token_ids,
    load_tokenizer,
    encode_token_bytes,
    encode_token_ids,
)
from ninefold.llm.labels import in_fold
from ninefold.llm.language import fit_language_profiles, with_language
from ninefold.llm.packing import pack_documents
from ninefold.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    with_quality_score,
)
from ninefold.llm.quality_rules import apply_quality_rules
from ninefold.llm.simhash import find_near_duplicate_groups
from ninefold.llm.texts import with_column_evaluated_once
from ninefold.llm.toxicity import MIN_TOXIC_SCORE, fit_lexicon, with_toxicity
from ninefold.llm.vector_search import find_nearest_neighbours
from ninefold.sources.tables import read_source


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules, with cutoffs certified per language."""
    verdicts = apply_quality_rules(
        _read_documents(spark, data_dir), _read_labels(spark, data_dir)
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(
        "doc_id", *stat_cols, "base_failed", "kept", "failed_rule", "risk_bound"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, folds=4)
    model = fit_quality_model(docs, _read_labels(spark, data_dir).filter(~held_out))
    return _select_predictions(
        with_quality_score(docs, model), held_out, MIN_QUALITY_SCORE
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        with_column_evaluated_once(
            _read_documents(spark, data_dir),
            "ids",
            encode_token_bytes(load_tokenizer()),
        )
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, excluding itself, of each embedding with an id divisible by 20."""
    vectors = read_source(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, folds=5)
    lexicon = fit_lexicon(docs, _read_labels(spark, data_dir).filter(~held_out))
    return _select_predictions(with_toxicity(docs, lexicon), held_out, MIN_TOXIC_SCORE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    tokenizer = load_tokenizer()
    return with_column_evaluated_once(
        _read_documents(spark, data_dir), "ids", encode_token_ids(tokenizer)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_token_ids("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of personal data findings per base kind, and the spans of all findings."""
    return _build_span_report(
        personal_data.with_personal_data(_read_documents(spark, data_dir)),
        personal_data.BASE_KINDS,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from among the values of the ``lang`` column."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, folds=3)
    predictions = with_language(docs, fit_language_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train on labelled ``findings`` and return each document's secret count per base kind, and all secret spans."""
    model = secret_scan.train_secret_model(findings)
    return _build_span_report(
        secret_scan.with_secrets(docs, model), secret_scan.BASE_KINDS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "labels")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _build_span_report(scanned: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
