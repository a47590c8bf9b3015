import random
import re
from itertools import cycle, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pytest

from kioskledger.llm.chunk_dedup import (
    GEAR_TABLE,
    split_into_chunks,
    gear_hashes,
    with_repeats_removed,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_numbered_docs,
    edge_case_documents,
    run_on_edge_cases,
    prose,
)

RADIUS = 16


def chunk_texts(*texts):
    chunks_per_text = split_into_chunks(pa.array(texts), RADIUS).to_pylist()
    return [
        [text[c["start"] : c["end"]] for c in chunks]
        for text, chunks in zip(texts, chunks_per_text)
    ]


def remove_spans(row):
    text = row["text"]
    for span in reversed(row["removed_spans"]):
        text = text[: span["start"]] + text[span["end"] :]
    return text


def test_gear_hashes_match_bytewise_rolling_hash():
    data, hashes = prose(0).encode(), [0]
    for byte in data:
        hashes.append((2 * hashes[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == hashes[1:]


def test_chunks_cover_text_and_are_independent_of_batch():
    texts = [row["text"] or "" for row in edge_case_documents()]
    batch_chunks = chunk_texts(*texts)
    assert list(map("".join, batch_chunks)) == texts
    assert batch_chunks == [chunk_texts(text)[0] for text in texts]
    assert all(
        len(chunk.encode()) > RADIUS
        for chunks in batch_chunks
        for chunk in chunks[1:-1]
    )


def plain_chunks(text):
    """Reference chunker for single-spaced text: split after spaces whose hash is a local minimum."""
    data, hashes = bytes(16) + text.encode(), [0]
    for byte in data:
        hashes.append((2 * hashes[-1] + int(GEAR_TABLE[byte])) % 2**16)
    candidates = [pos for pos in range(1, len(data)) if data[pos - 1] == 0x20]
    cut_points = [
        pos
        for pos in candidates
        if all(
            hashes[pos] < hashes[other]
            for other in candidates
            if 0 < abs(other - pos) <= RADIUS
        )
    ]
    boundaries = {16, *cut_points, len(data)}
    for start, end in pairwise(sorted(boundaries)):
        for min_pos in range(start + 4 * RADIUS, end - 4 * RADIUS + 1, 4 * RADIUS):
            boundaries.add(min(pos for pos in [*candidates, end] if pos >= min_pos))
    return [data[start:end].decode() for start, end in pairwise(sorted(boundaries))]


@pytest.mark.parametrize("across_only", [False, True])
def test_chunks_and_removed_spans_match_reference_implementation(spark, across_only):
    rng = random.Random(5)
    passages = [prose(n, 20 + n) for n in range(60)]
    texts = [" ".join(" ".join(rng.choices(passages, k=8)).split()) for _ in range(25)]
    assert chunk_texts(*texts) == list(map(plain_chunks, texts))

    docs = documents(spark, make_numbered_docs(texts))
    seen = set()
    for _, row in sorted(
        collect_by_id(with_repeats_removed(docs, across_only=across_only)).items()
    ):
        prior_chunks, duplicate_mask = set(seen) if across_only else seen, ""
        for chunk in plain_chunks(row["text"]):
            duplicate_mask += "-x"[chunk in prior_chunks] * len(chunk)
            seen.add(chunk)
        expected = [run.span() for run in re.finditer("x{170,}", duplicate_mask)]
        assert [
            (span["start"], span["end"]) for span in row["removed_spans"]
        ] == expected


def test_insertion_changes_only_adjacent_chunks():
    unspaced = "".join(chr(0x4E00 + n * n % 5_003) for n in range(1_500))
    for text in (prose(1, 800), unspaced):
        before, after = chunk_texts(text, f"{text[:700]}inserted{text[700:]}")
        assert len(before) > 100 and len(set(before) - set(after)) <= 3


def test_whitespace_changes_do_not_affect_boundaries_or_digests():
    words = f"{prose(3, 200)} çà €uro {prose(4, 200)}".split()
    separators = cycle([" ", "\n", "  ", "\r\n\t", " ", "\n\n"])
    texts = [
        "".join(f"{word} " for word in words),
        "".join(map(add, words, separators)),
    ]
    plain, wrapped = split_into_chunks(pa.array(texts), RADIUS).to_pylist()
    assert [chunk["digest"] for chunk in plain] == [
        chunk["digest"] for chunk in wrapped
    ]

    plain, wrapped = chunk_texts(*texts)
    assert "".join(wrapped) == texts[1]
    assert list(map(str.split, plain)) == list(map(str.split, wrapped))


def test_periodic_text_splits_into_bounded_repeating_chunks():
    short_chunks, long_chunks = chunk_texts("the " * 60, f"{prose(2)} {'the ' * 500}")
    assert max(map(len, long_chunks)) <= 8 * RADIUS and short_chunks[1] in long_chunks


def test_removes_only_later_occurrences_of_duplicate_passage(spark):
    passage = prose("passage", 51)
    boilerplate = "All rights reserved by the publisher of this page."
    texts = [f"{prose(n, 40 + n)} {passage} {prose(100 + n)}" for n in range(20)]
    texts += [f"{boilerplate}\n{prose(n)}" for n in range(20, 60)]
    texts.append(f"{prose('echo', 80)} and again {prose('echo', 80)}")
    rows_by_id = collect_by_id(
        with_repeats_removed(
            documents(spark, make_numbered_docs(texts)[::-1]), across_only=True
        )
    )

    assert {n for n, row in rows_by_id.items() if row["removed_chars"]} == set(
        range(1, 20)
    )
    assert all(row["clean_text"] == remove_spans(row) for row in rows_by_id.values())
    for n in range(1, 20):
        (span,) = rows_by_id[n]["removed_spans"]
        assert texts[n][span["start"] : span["end"]].strip() in passage
        assert rows_by_id[n]["removed_chars"] > 0.7 * len(passage)


def test_edge_case_rows_are_deduplicated_only_across_doc_ids(spark):
    rows = run_on_edge_cases(spark, with_repeats_removed)
    assert [
        (row["doc_id"], row["clean_text"]) for row in rows if row["removed_chars"]
    ] == [(8, "")]
    assert all(row["clean_text"] == remove_spans(row) for row in rows)
