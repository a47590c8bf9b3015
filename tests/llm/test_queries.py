"""Tests for the built-in corpus queries on sample and edge-case tables."""

import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kioskledger.llm import queries, queries_sql, runtime
from tests.llm.corpora import (
    collect_by_id,
    run_corpus_sql,
    make_doc,
    edge_case_documents,
    prose,
    write_corpus,
)
from tests.support import row_multiset

SQL_PARITY_CASES = [
    (queries.quality_rule_verdicts, queries_sql.QUALITY_RULE_VERDICTS),
    (queries.secret_findings, queries_sql.SECRET_COUNTS),
    (queries.source_mix, queries_sql.SOURCE_SIZES),
    (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
]


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    rows = edge_case_documents() + [
        make_doc(0, f"{prose(n, 3 * n)}\n{prose('menu', 40)}") for n in range(30)
    ]
    renumbered = [row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), renumbered)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize(
    "query, sql", SQL_PARITY_CASES, ids=[q.__name__ for q, _ in SQL_PARITY_CASES]
)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    expected = run_corpus_sql(data_dir, sql).sort_by("doc_id")
    actual = (
        query(spark, data_dir)
        .select(*expected.column_names)
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual.schema.types == expected.schema.types
    for name in expected.column_names:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-9
        ), name


@pytest.mark.parametrize(
    "query",
    [queries.quality_rule_verdicts, queries.secret_findings, queries.source_mix],
)
def test_quality_rules_secret_scan_and_source_mix_use_no_python_udfs(
    spark, awkward_corpus, capsys, query
):
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(runtime, "prepare_workers")
        query(spark, awkward_corpus).explain()
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", capsys.readouterr().out)


@pytest.mark.parametrize(
    "query, name, fold, folds",
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 2, 4),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, name, fold, folds
):
    def is_held_out(row):
        return zlib.crc32(b"%d" % row["doc_id"]) % folds == fold

    rows, labels = (
        pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        for table in ("documents", "labels")
    )
    scored_df = query(spark, sample_dir)
    rows_by_id = collect_by_id(scored_df)
    assert len(rows_by_id) == len(rows)
    assert all(row["held_out"] == is_held_out(row) for row in rows_by_id.values())
    correct = [
        rows_by_id[row["doc_id"]]["predicted"] == row[name]
        for row in labels
        if is_held_out(row)
    ]
    assert sum(correct) > 0.93 * len(correct)

    flipped_labels = [
        row | {name: 1 - row[name]} if is_held_out(row) else row for row in labels
    ]
    masked_rows = [row | {"lang": None, "source": None} for row in rows]
    assert row_multiset(
        query(spark, write_corpus(tmp_path, masked_rows, flipped_labels))
    ) == row_multiset(scored_df)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert score > base_score


def test_packed_chunk_checksums_match_token_ids(spark, awkward_corpus, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    remaining_ids = {
        row["doc_id"]: [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for row in pq.read_table(f"{awkward_corpus}/documents.parquet").to_pylist()
    }
    for chunk in queries.sequence_layout(spark, awkward_corpus).sort("start").collect():
        ids, remaining_ids[chunk.doc_id] = (
            remaining_ids[chunk.doc_id],
            remaining_ids[chunk.doc_id][chunk.length :],
        )
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *ids[: chunk.length])
        )
    assert not any(remaining_ids.values())
