import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from kioskledger.llm.pair_counts import PairCountConfig
from kioskledger.llm.perfect_hash import PerfectHash
from kioskledger.llm.queries import (
    BYTE_TOKENIZER_FILE,
    PIECE_TOKENIZER_FILE,
    tokenizer_alignment,
)
from kioskledger.llm.token_alignment import (
    SHAPE_COLUMNS,
    SUPPORT_COLUMNS,
    count_links,
    tokenize_with_both,
    with_alignment,
)
from kioskledger.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_numbered_docs,
    edge_case_documents,
    prose,
    write_corpus,
)
from tests.support import row_multiset

PIECES = [
    *["a", "the", "'s", "'", "7", ".", "é", "漢", "😀", "—", "▁", "\x00", "\x1c"],
    *[" ", " ", " ", "\n", "\t", "\r", "\x85", "\xa0", "\u2028", "\u3000", "\u1680"],
    *["<|endoftext|>", "<s>", "<unk>", "<0x0A>"],
]


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return [
        f"{tokenizer_dir}/{name}"
        for name in (BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE)
    ]


@pytest.fixture(scope="module")
def vocabularies(paths):
    vocabulary_classes = ByteLevelVocabulary, PieceVocabulary
    return [
        cls.from_file(path, by_word=True)
        for cls, path in zip(vocabulary_classes, paths)
    ]


def random_texts(count):
    rng = random.Random(count)
    return ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(count)]


def reference_alignment(paths, texts):
    """Tokenize each full text with both tokenizers and link the tokens that share a byte."""
    byte_tokenizer = Tokenizer.from_file(paths[0])
    piece_tokenizer = SentencePieceProcessor(model_file=paths[1])
    byte_tokenizer.encode_special_tokens = True

    def piece_to_bytes(token):
        text = piece_tokenizer.id_to_piece(token).replace("▁", " ")
        return (
            bytes([int(text[1:-1], 16)])
            if piece_tokenizer.is_byte(token)
            else text.encode()
        )

    def align(text):
        a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        b_ids = piece_tokenizer.encode(text)
        if b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        a_index_by_byte = [
            i
            for i, token in enumerate(a_ids)
            for _ in byte_tokenizer.id_to_token(token)
        ]
        b_index_by_byte = [
            i for i, token in enumerate(b_ids) for _ in piece_to_bytes(token)
        ]
        links = sorted(set(zip(a_index_by_byte, b_index_by_byte, strict=True)))
        group_starts = [
            (0, 0),
            *[
                curr
                for prev, curr in pairwise(links)
                if prev[0] != curr[0] and prev[1] != curr[1]
            ],
        ]
        groups = [
            (a_ids[i:k], b_ids[j:m])
            for (i, j), (k, m) in pairwise([*group_starts, (len(a_ids), len(b_ids))])
        ]
        return a_ids, b_ids, groups, [(a_ids[i], b_ids[j]) for i, j in links]

    alignments = [align(text or "") for text in texts]
    counts = Counter(link for *_, links in alignments for link in links)
    max_count_by_b_id = Counter()
    for (_, b_id), count in counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    results = [
        (
            *map(len, (a_ids, b_ids, groups, links)),
            sum(counts[link] == max_count_by_b_id[link[1]] for link in links),
            sum(counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for a_ids, b_ids, groups, links in alignments
    ]
    return results, counts


@pytest.mark.parametrize("size", [0, 1, 2, 33, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = np.array(
        list(accumulate(random.Random(size).choices([1, 2, 2**32], k=size + 500)))
    )
    known_keys, unknown_keys = np.split(
        np.random.default_rng(size).permutation(keys), [size]
    )
    perfect_hash = PerfectHash.of(np.tile(known_keys, 2))
    assert sorted(perfect_hash.slots(known_keys)) == list(range(size))
    assert (perfect_hash.slots(unknown_keys) == -1).all()
    assert 64 * len(perfect_hash.words) <= 3.5 * size + 256


def test_per_word_encoding_matches_full_text_encoding(vocabularies):
    texts = pa.array(random_texts(20_000))
    for vocabulary in vocabularies:
        assert vocabulary.encode(texts) == type(vocabulary)(
            vocabulary.definition
        ).encode(texts)


def test_per_word_encoding_rejects_tokenizer_with_cross_word_merges(tmp_path):
    token_to_id = {token: token_id for token_id, token in enumerate(["Ġ", "q", "qĠ"])}
    tokenizer = Tokenizer(models.BPE(token_to_id, [("q", "Ġ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(str(tmp_path / "joining.json"))
    with pytest.raises(ValueError, match="joins words"):
        ByteLevelVocabulary.from_file(str(tmp_path / "joining.json"), by_word=True)


def test_edge_case_alignment_matches_reference_across_shards_and_waves(
    spark, paths, vocabularies
):
    rows = edge_case_documents() + make_numbered_docs(random_texts(300))
    expected, expected_counts = reference_alignment(
        paths, [row["text"] for row in rows]
    )
    docs_df = (
        documents(spark, rows, clashing=True)
        .withColumnRenamed("lang", "found")
        .repartition(5)
    )

    tokens = tokenize_with_both(docs_df, *vocabularies)
    counts = count_links(
        tokens, PairCountConfig(100, len(expected_counts) * 2 // 3, fan_in=2)
    )
    assert counts.shards > 4 and len(counts.waves) == 2
    assert {
        (a_id, b_id): count
        for a_id, b_id, count in counts.pairs("a_id", "b_id").collect()
    } == expected_counts
    aligned_df = with_alignment(tokens, counts)
    assert {"found", *CONFLICTING_COLUMNS} < set(aligned_df.columns)
    assert row_multiset(
        aligned_df.select("doc_id", *SHAPE_COLUMNS, *SUPPORT_COLUMNS, "groups")
    ) == Counter((row["doc_id"], *result) for row, result in zip(rows, expected))


def test_links_missing_from_counted_corpus_have_zero_support(spark, vocabularies):
    corpus_tokens, new_tokens = (
        tokenize_with_both(documents(spark, make_numbered_docs([text])), *vocabularies)
        for text in ("the the of", f"the {prose(0)}")
    )
    assert with_alignment(new_tokens, count_links(corpus_tokens)).select(
        *SUPPORT_COLUMNS
    ).collect() == [(1, 2)]


@pytest.mark.parametrize("texts", ["samples", [], [None, "", "▁"]], ids=str)
def test_tokenizer_alignment_query_matches_reference(
    spark, sample_dir, tmp_path, paths, texts
):
    folder = (
        sample_dir
        if texts == "samples"
        else write_corpus(tmp_path, make_numbered_docs(texts))
    )
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    expected, _ = reference_alignment(paths, docs["text"])
    assert row_multiset(tokenizer_alignment(spark, folder)) == Counter(
        (doc_id, *counts, groups and sha256(groups.encode()).hexdigest())
        for doc_id, (*counts, groups) in zip(docs["doc_id"], expected)
    )
