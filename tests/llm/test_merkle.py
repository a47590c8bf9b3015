import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import batched, product

import pytest

from kioskledger.llm.merkle import (
    MAX_CHILDREN,
    compare_versions,
    build_merkle_trees,
    with_fingerprint,
)
from tests.llm.corpora import (
    collect_by_id,
    make_doc,
    documents,
    make_numbered_docs,
    edge_case_documents,
    run_on_edge_cases,
    prose,
)


def split_sentences(paragraph):
    return re.findall(r"[^.!?。]*+[.!?。]+\s*|[^.!?。]+", paragraph, re.ASCII)


def split_paragraphs(text):
    lines = re.findall(r"[^\n]*\n[\r\n]*|[^\n]+", text or "")
    return [
        "".join(batch)
        for line in lines
        for batch in batched(split_sentences(line), MAX_CHILDREN)
    ]


def reference_merkle_root(text):
    def digest(level, parts):
        return sha256(level + b":" + b"".join(parts)).digest()

    sections = [[]]
    for paragraph in split_paragraphs(text):
        leaves = [
            digest(b"sentence", [sentence.encode()])
            for sentence in split_sentences(paragraph)
        ]
        sections[-1].append(digest(b"paragraph", leaves))
        is_boundary = zlib.crc32(paragraph.encode()) % 4 == 0 or paragraph.endswith(
            ("\n\n", "\n\r\n")
        )
        if is_boundary or len(sections[-1]) == MAX_CHILDREN:
            sections.append([])
    return digest(
        b"text", [digest(b"section", nodes) for nodes in sections if nodes]
    ).hex()


def compare_text_pairs(spark, pairs):
    old_df, new_df = (
        documents(spark, make_numbered_docs(texts)) for texts in zip(*pairs)
    )
    rows = (
        compare_versions(old_df, new_df)
        .select("doc_id", "likeness", "removed", "added")
        .collect()
    )
    return [row[1:] for row in sorted(rows)]


def test_root_hashes_match_reference_for_edge_cases_and_high_fan_out(spark):
    rows = run_on_edge_cases(spark, with_fingerprint)
    cases = product(["a. ", "a.\n"], [MAX_CHILDREN, 200], ["", "\n", "x"])
    high_fan_out_texts = [unit * repeats + suffix for unit, repeats, suffix in cases]
    rows += with_fingerprint(
        documents(spark, make_numbered_docs(high_fan_out_texts))
    ).collect()
    assert all(row["fingerprint"] == reference_merkle_root(row["text"]) for row in rows)


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("a. \n:", k=rng.randrange(6))) for _ in range(1_500)]
    fingerprints_df = with_fingerprint(
        documents(spark, make_numbered_docs(texts))
    ).select("text", "fingerprint")
    roots = [row.fingerprint for row in fingerprints_df.distinct().collect()]
    assert len(roots) == len(set(roots)) == len(set(texts))


def test_tree_contains_root_and_sections_covering_the_text(spark):
    text = prose("sections", 2_000)
    trees_df = build_merkle_trees(documents(spark, [make_doc(1, text)], clashing=True))
    root, *sections = trees_df.sort("start").collect()
    assert (root.digest.hex(), root.size, root.key) == (
        reference_merkle_root(text),
        len(text),
        "key",
    )
    assert "".join(text[row.start : row.start + row.size] for row in sections) == text


def test_tree_diff_locates_edited_sentences(spark):
    lines = prose("book", 3_000).split("\n")
    edited = [
        *lines[:7],
        f"😀 A new start! {lines[7]}",
        *lines[8:50],
        "Inserted.",
        *lines[53:],
    ]
    before = "\n".join(lines)
    after = "\n".join(edited)
    (_, removed, added), unchanged = compare_text_pairs(
        spark, [(before, after), (before, before)]
    )
    assert [after[start:end] for start, end in added] == [
        "😀 A new start! ",
        "Inserted.\n",
    ]
    assert [before[start:end].splitlines() for start, end in removed] == [lines[50:53]]
    assert unchanged == (1, [], [])


def test_similarity_is_fraction_of_text_in_shared_sentences(spark):
    rng = random.Random(4)
    parts = ["One. ", "Two words. ", "Three more words.\n", "\n", "Open end"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)]
    pairs = [
        *zip(texts, texts[1:]),
        ("", ""),
        ("a", ""),
        ("a.\n" * 30_000, "a.\nb.\n" * 20_000),
    ]
    for pair, (similarity, removed, _) in zip(
        pairs, compare_text_pairs(spark, pairs), strict=True
    ):
        old_counts, new_counts = (
            Counter(s for p in split_paragraphs(t) for s in split_sentences(p))
            for t in pair
        )
        shared_chars = sum(map(len, (old_counts & new_counts).elements()))
        total_chars = len("".join(pair))
        assert similarity == pytest.approx(
            2 * shared_chars / total_chars if total_chars else 1
        )
        assert sum(end - start for start, end in removed) == len(pair[0]) - shared_chars


def test_comparing_400_000_sentences_fits_in_default_heap(spark):
    ((_, removed, added),) = compare_text_pairs(
        spark, [("a.\n" * 400_000, "a.\n" * 399_999 + "b.\n")]
    )
    assert removed == added == [(1_199_997, 1_200_000)]


def test_compares_edge_case_and_missing_docs_with_one_shuffle_and_no_python_udfs(
    spark, capsys
):
    old_df = documents(spark, edge_case_documents(), clashing=True)
    changes_df = compare_versions(old_df, old_df.filter("doc_id IS DISTINCT FROM 4"))
    changes_df.explain()
    plan = capsys.readouterr().out
    rows_by_id = collect_by_id(changes_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    deleted_row = rows_by_id.pop(4)
    assert (deleted_row["new_fingerprint"], deleted_row["likeness"]) == (None, 0)
    assert deleted_row["removed"] == [{"start": 0, "end": 3}]
    assert rows_by_id.keys() == {row["doc_id"] for row in edge_case_documents()} - {4}
    assert all(
        row["old_fingerprint"] == row["new_fingerprint"] for row in rows_by_id.values()
    )
    assert compare_versions(old_df.limit(0), old_df.limit(0)).isEmpty()
