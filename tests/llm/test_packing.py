import os
import random
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kioskledger.llm import tokenizing
from kioskledger.llm.packing import (
    assemble_sequences,
    split_token_stream,
    build_token_stream,
)
from kioskledger.llm.tokenizing import Encoder
from tests.llm.corpora import documents, make_numbered_docs, edge_case_documents, prose

END, PAD, LENGTH = 1, 0, 64


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoder(request, tokenizer_dir):
    name, by_word = request.param
    return Encoder.from_file(os.path.join(tokenizer_dir, name), by_word)


def reference_token_ids(encoder, texts):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def ids_in(content):
    return np.frombuffer(content, "<u4").tolist()


def test_cached_word_encoding_matches_full_text_encoding(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    edge_case_texts = [row["text"] or "" for row in edge_case_documents()]
    for texts in [
        [],
        [""],
        edge_case_texts,
        *[[prose(n), "it's \u0301a 12,5"] for n in range(12)],
    ]:
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert list(map(ids_in, encoded.to_pylist())) == reference_token_ids(
            encoder, texts
        )


def test_encoding_matches_reference_on_random_strings(encoder):
    rng = random.Random(0)
    parts = [*map(chr, range(256)), *"aeAE.,!' " * 20, "\u030c", "İ"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    encoded = encoder.encode(pa.array(texts))
    assert list(map(ids_in, encoded.to_pylist())) == reference_token_ids(encoder, texts)


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        Encoder.from_file(
            os.path.join(tokenizer_dir, "byte_bpe_50k.json"), by_word=True
        )


def test_packing_fills_sequences_and_round_trips_every_document(
    spark, encoder, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    rows = edge_case_documents() + make_numbered_docs(prose(n, n) for n in range(40))
    docs = documents(spark, rows, clashing=True).repartition(5, "n_chars")
    chunks_df = split_token_stream(build_token_stream(docs, encoder, END), LENGTH)

    sorted_chunks = chunks_df.orderBy("sequence_id", "offset").toArrow().to_pylist()
    stream, reconstructed = [], []
    for _, doc_chunks in groupby(sorted_chunks, itemgetter("position")):
        ids = []
        for chunk in doc_chunks:
            assert (chunk["sequence_id"], chunk["offset"]) == divmod(
                len(stream), LENGTH
            )
            assert (
                chunk["start"] == len(ids)
                and 0 < chunk["length"] <= LENGTH - chunk["offset"]
            )
            ids += ids_in(chunk["ids"])
            stream += ids[-chunk["length"] :]
        assert chunk["doc_tokens"] == len(ids)
        reconstructed.append((chunk["doc_id"], ids))
    expected = reference_token_ids(encoder, [row["text"] for row in rows])
    originals = [(row["doc_id"], [*ids, END]) for row, ids in zip(rows, expected)]
    assert sorted(reconstructed, key=repr) == sorted(originals, key=repr)

    sequences = (
        assemble_sequences(chunks_df, LENGTH, PAD).orderBy("sequence_id").collect()
    )
    padding = [PAD] * (-len(stream) % LENGTH)
    assert ids_in(b"".join(row.ids for row in sequences)) == stream + padding
    offsets = [boundary.offset for row in sequences for boundary in row.boundaries]
    assert offsets == [chunk["offset"] for chunk in sorted_chunks]


def test_empty_input_produces_no_sequences(spark, encoder):
    chunks_df = split_token_stream(
        build_token_stream(documents(spark, []), encoder, END), LENGTH
    )
    assert assemble_sequences(chunks_df, LENGTH, PAD).isEmpty()
