"""Tests that each pipeline stage takes effect and handles edge-case rows."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from kioskledger.llm.runtime import stored
from tests.llm.corpora import (
    make_doc,
    documents,
    edge_case_documents,
    prose,
    split_words,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def stage_results(spark, docs, data_dir):
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
        yield docs.toArrow().to_pylist()


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = [
        make_doc(n, prose(n), "rare" if n < 103 else "web") for n in range(100, 160)
    ]
    # The low-quality texts and the password are synthetic test data.
    low_quality_docs = [
        make_doc(n, " | ".join(split_words(prose(n)))) for n in range(200, 220)
    ]
    doc_with_secret = make_doc(300, f"{prose(300)} password=NotARealPassword", "rare")
    duplicates = [
        make_doc(301, prose(100)),
        make_doc(302, f"{prose(101)} with an ending"),
    ]
    rows = [*clean_docs, *low_quality_docs, doc_with_secret, *duplicates]
    labels = [
        {"doc_id": row["doc_id"], "quality": int(row in clean_docs)}
        for row in clean_docs + low_quality_docs
    ]
    data_dir = write_corpus(tmp_path, rows, labels[::2])
    filtered, deduplicated, redacted, mixed, chunks = stage_results(
        spark, documents(spark, rows), data_dir
    )

    def sort_by_id(records):
        return sorted(records, key=lambda row: row["doc_id"])

    assert sort_by_id(filtered) == [*clean_docs, doc_with_secret, *duplicates]
    assert sort_by_id(deduplicated) == [*clean_docs, doc_with_secret]
    assert sort_by_id(redacted) == [
        *clean_docs,
        make_doc(300, f"{prose(300)} password=[REDACTED]", "rare"),
    ]
    sample_counts = Counter(row["doc_id"] for row in mixed)
    assert [sample_counts[n] for n in (100, 101, 102, 300)] == [
        3
    ] * 4 and sample_counts.total() == len(redacted)
    assert all(row in redacted for row in mixed)
    assert (
        Counter(chunk["doc_id"] for chunk in chunks if chunk["start"] == 0)
        == sample_counts
    )


def test_edge_case_rows_and_extra_columns_pass_through_every_stage(spark, tmp_path):
    docs = documents(spark, edge_case_documents(), clashing=True)
    docs = docs.selectExpr("*", "7 AS Score", "7 AS secrets", "7 AS size", "7 AS `a.b`")
    *stage_outputs, chunks = stage_results(spark, docs, write_corpus(tmp_path, []))
    assert [len(rows) for rows in stage_outputs[:3]] == [16, 10, 10]
    extra_columns = list(docs.first().asDict().items())[5:]
    assert all(
        list(row.items())[5:] == extra_columns for rows in stage_outputs for row in rows
    )
    assert sum(chunk["start"] == 0 for chunk in chunks) == len(stage_outputs[-1])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [])).isEmpty()
