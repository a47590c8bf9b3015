import math
import random
from collections import Counter, defaultdict
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from kioskledger.llm.katz_model import fit_katz_model, good_turing_discounts
from kioskledger.llm.katz_scoring import score_texts
from kioskledger.llm.katz_tables import MARKERS, load_katz_model, save_katz_model
from kioskledger.llm.ngram_layout import plan_layout
from kioskledger.llm.pages import (
    PageShuffler,
    pack,
    read_topic_rows,
    pages_to_table,
    unpack_pages,
)
from tests.llm.corpora import (
    documents,
    make_numbered_docs,
    edge_case_documents,
    prose,
    split_words,
)

START, END = MARKERS.values()


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for offset in range(order):
                self.after[ngram[offset:-1]][ngram[-1]] += 1
        self.by_count = Counter(
            (len(context), count)
            for context, counts in self.after.items()
            for count in counts.values()
        )
        self.context = cache(self._context)

    def grams(self, text):
        words = [word.encode().lower().decode() for word in split_words(text)]
        tokens = [START] * (self.order - 1) + words + [END]
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def kept(self, length, count):
        n = [self.by_count[length, frequency] for frequency in range(7)]
        if count > 5 or 6 * n[6] >= n[1]:
            return count
        correction = 6 * n[6] / n[1]
        discount = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return count * discount if 0 < discount < 1 else count

    def _context(self, context):
        counts = self.after[context]
        discounted = {
            token: self.kept(len(context), count) for token, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_order_mass = (
            sum(self.probability((*context[1:], token)) for token in counts)
            if context
            else 0
        )
        backoff_weight = (1 - sum(discounted.values()) / total) / (1 - lower_order_mass)
        return {
            token: count / total for token, count in discounted.items()
        }, backoff_weight

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        probabilities, backoff_weight = self.context(ngram[:-1])
        return probabilities.get(ngram[-1]) or backoff_weight * self.probability(
            ngram[1:]
        )

    def sums(self, text):
        unigram_counts = self.after[()]
        ngrams = self.grams(text)
        total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in unigram_counts for ngram in ngrams),
            "base_score": sum(
                math.log10((unigram_counts[ngram[-1]] + 0.5) / total)
                for ngram in ngrams
            ),
            "score": sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        }


def assert_scores_match(reference, scored_df, rows):
    def sort_scores(results):
        return sorted(results, key=lambda row: (str(row["doc_id"]), row["score"]))

    expected_rows = [
        {"doc_id": row["doc_id"], **reference.sums(row["text"])} for row in rows
    ]
    for actual, expected in zip(
        sort_scores(scored_df.toArrow().to_pylist()),
        sort_scores(expected_rows),
        strict=True,
    ):
        assert actual.pop("doc_id") == expected.pop("doc_id")
        assert actual == pytest.approx(expected, rel=1e-9, abs=1e-8)


def skewed_texts():
    """Generate texts where one word is a third of all tokens and another has many distinct successors."""
    rng = random.Random(7)
    return [
        f"{prose(n, 30)} {'the ' * 30} {' '.join(f'of w{rng.random():.3f}' for _ in range(15))}"
        for n in range(200)
    ]


def test_pack_round_trips_values_of_every_bit_width():
    boundary_values = [
        value for bits in range(65) for value in (2**bits - 1, 2**bits % 2**64)
    ]
    rows = np.array(
        [boundary_values, boundary_values[::-1], [0] * len(boundary_values)], np.uint64
    )
    assert (unpack_pages(pack(rows)) == rows).all()
    assert unpack_pages(pack(rows[:, :0])).shape == (3, 0)


def test_multistage_shuffle_routes_rows_to_correct_shards(spark):
    shuffler = PageShuffler(shards=50, fan_out=4)
    values = np.arange(3_000, dtype=np.uint64)
    batches = [shuffler.send(topic, values * topic % 50, [values]) for topic in (1, 7)]
    assert [len(batch) for batch in batches] == [4, 4]
    pages = shuffler.deliver(spark.createDataFrame(pages_to_table(batches))).toArrow()
    for shard in range(50):
        (actual,) = read_topic_rows(
            pages.filter(pages["shard"].to_numpy() == shard), 7, 1
        )
        assert sorted(actual) == list(values[values * 7 % 50 == shard])


def test_total_discount_equals_singleton_count():
    count_of_counts = np.array([0, 10_000, 2_100, 820, 430, 260, 170])
    discounts = good_turing_discounts(count_of_counts)
    assert discounts @ count_of_counts == pytest.approx(10_000) and discounts[-1] == 0
    assert not good_turing_discounts(np.zeros(7, int)).any()


def test_layout_balances_shards_on_skewed_data(spark):
    texts = skewed_texts()
    layout = plan_layout(
        documents(spark, make_numbered_docs(texts)), order=3, shards=16
    )
    windows, sizes = layout.windows(pa.array(texts))
    doc_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    shard_sizes = np.bincount(layout.shard_of(windows, doc_ids).astype(int))
    assert shard_sizes.max() < 1.6 * shard_sizes.mean()


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference(spark, order):
    texts = [
        *skewed_texts(),
        *map(partial(prose, length=200), range(200, 260)),
        "",
        "Été ÉTÉ OF",
    ]
    random.Random(8).shuffle(texts)
    docs = documents(spark, make_numbered_docs(texts))
    model = fit_katz_model(docs.filter(col("doc_id") < 200), order)
    assert_scores_match(
        ReferenceKatz(texts[:200], order),
        score_texts(docs, model),
        make_numbered_docs(texts),
    )


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceKatz(skewed_texts(), order=3)
    vocabulary = list(reference.after[()])
    for context in [
        (START, START),
        ("the", "the"),
        ("the", "of"),
        ("ba", "de"),
        ("no", "such"),
    ]:
        unseen_mass = (len(vocabulary) + 1) * reference.probability(
            (*context, "unseen")
        )
        total = (
            sum(reference.probability((*context, token)) for token in vocabulary)
            + unseen_mass
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_edge_case_scores_match_reference_with_replicated_shards(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows, clashing=True)
    model = fit_katz_model(docs)
    scored_df = score_texts(
        docs, model, shard_bytes=150_000 // model.estimates.layout.shards
    )
    assert_scores_match(
        ReferenceKatz([row["text"] for row in rows], 3), scored_df, rows
    )
    assert score_texts(docs.limit(0), model).isEmpty()


def test_saved_ngram_tables_match_reference(spark, tmp_path):
    texts = [*skewed_texts(), None, "", "Été ÉTÉ OF"]
    docs = documents(spark, make_numbered_docs(texts))
    reference = ReferenceKatz(texts, 3)
    model = fit_katz_model(docs)
    save_katz_model(model, str(tmp_path), docs)

    words = {
        r["token"]: r["word"]
        for r in pq.read_table(tmp_path / "words.parquet").to_pylist()
    }
    rows = pq.read_table(tmp_path / "ngrams.parquet").to_pylist()
    saved = {tuple(map(words.get, row["tokens"])): row for row in rows}
    assert len(rows) == len(saved) == sum(map(len, reference.after.values()))
    for ngram, row in saved.items():
        assert (row["order"], row["count"]) == (
            len(ngram),
            reference.after[ngram[:-1]][ngram[-1]],
        )
        assert math.isclose(
            10 ** row["log_probability"], reference.probability(ngram), rel_tol=1e-8
        )
        assert math.isclose(
            10 ** row["log_backoff"], reference.context(ngram[:-1])[1], rel_tol=1e-8
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_katz_model(model, str(tmp_path))


@pytest.mark.parametrize(
    "learnt", [edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_save_load_round_trip_preserves_scores(spark, output, learnt):
    train_df = documents(spark, learnt, clashing=True)
    docs = documents(
        spark, make_numbered_docs([prose("twin"), prose("unseen", 500), "", None])
    )
    model = fit_katz_model(train_df)
    save_katz_model(model, output, train_df)
    loaded = load_katz_model(spark, output)
    before, after = (
        score_texts(docs, version).collect() for version in (model, loaded)
    )
    assert sorted(after) == sorted(before) and len(after) == 4


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    rows = make_numbered_docs(["two words"])
    scored_df = score_texts(
        documents(spark, rows), fit_katz_model(documents(spark, []))
    )
    assert_scores_match(ReferenceKatz([], 3), scored_df, rows)
