"""End-to-end pipeline tests: each stage is applied, and clean documents reach the output."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from ninefold.runtime import checkpoint
from tests.llm.corpus import library_tokenizer
from tests.support import group_rows, read_rows, write_tables


def test_drops_or_redacts_injected_documents_and_packs_clean_ones_intact(
    spark, medium_data, tmp_path
):
    rows, labels = read_rows(medium_data, "documents"), read_rows(medium_data, "labels")
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    first_text, second_text, *_ = (
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and len(row["text"]) > 6000
    )
    # The email address, low-quality text and duplicates are synthetic test data.
    injected_texts = [None, "это другой язык " * 99, "BUY!! NOW$$$ | " * 99]
    injected_texts += [
        first_text,
        f"{first_text} end",
        f"{second_text[:900]} jo@example.org",
    ]
    rows += [
        {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(injected_texts)
    ]

    chunks = (
        run(spark, write_tables(tmp_path, {"documents": rows, "labels": labels}))
        .sort("start")
        .toArrow()
    )
    decoded_texts = {
        doc_id: library_tokenizer().decode(
            np.frombuffer(b"".join(chunk["ids"] for chunk in doc_chunks), "<u4")[
                :-1
            ].tolist()
        )
        for (doc_id,), doc_chunks in group_rows(chunks.to_pylist(), "doc_id").items()
    }
    assert [doc_id for doc_id in decoded_texts if doc_id >= 10**6] == [10**6 + 5]
    assert decoded_texts[10**6 + 5].endswith(" [EMAIL]") and not any(
        "@" in text for text in decoded_texts.values()
    )
    clean_texts = {
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and not any(map(str.isdigit, row["text"]))
    }
    assert len(clean_texts & set(decoded_texts.values())) > 0.97 * len(clean_texts)


def test_stages_handle_edge_case_rows_and_filters_preserve_schema(
    spark, odd_docs, empty_data
):
    *filters, (_, pack) = STAGES
    filtered_dfs = {
        name: checkpoint(stage(spark, odd_docs, empty_data)) for name, stage in filters
    }
    assert all(df.dtypes == odd_docs.dtypes for df in filtered_dfs.values())
    assert [df.count() for df in filtered_dfs.values()] == [10, 15, 10, 15]
    assert pack(spark, odd_docs, empty_data).filter(F.col("start") == 0).count() == 15


def test_empty_corpus_produces_empty_output(spark, empty_data):
    assert run(spark, empty_data).collect() == []
