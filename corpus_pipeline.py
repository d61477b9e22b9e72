"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage takes a session, the previous
stage's output, and that directory. Every stage except the last preserves its input columns, regardless of
their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ninefold.llm.bpe import load_tokenizer, encode_token_bytes
from ninefold.llm.language import filter_by_language, fit_language_profiles
from ninefold.llm.packing import assemble_sequences, pack_documents
from ninefold.llm.personal_data import redact_personal_data
from ninefold.llm.quality_classifier import fit_quality_model, filter_by_quality
from ninefold.llm.simhash import drop_near_duplicates
from ninefold.llm.texts import with_column_evaluated_once
from ninefold.runtime import new_work_dir
from ninefold.session import build_session
from ninefold.sources.tables import read_source


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    Rows with a null ``lang`` are excluded from fitting but still filtered. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents in ``docs`` and drop the documents it rejects.

    If none is labelled bad, all are kept. Null text is treated as empty. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, read_source(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row (null text as empty) and return chunks with their token ids and sequence positions."""
    return pack_documents(
        with_column_evaluated_once(docs, "ids", encode_token_bytes(load_tokenizer()))
    )


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed chunks. Each stage is written to shared storage to avoid recomputation."""
    work_dir = new_work_dir(spark)
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
