import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kioskledger.llm import bucket_links, tile_links
from kioskledger.llm.dart_minhash import WeightedSets, compute_signatures
from kioskledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_numbered_docs,
    edge_case_documents,
    prose,
    split_words,
)
from tests.support import make_df_from_columns


def shingles(text):
    words = split_words(text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(multisets):
    cluster_ids = list(range(len(multisets)))
    for i, j in combinations(range(len(multisets)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and weighted_jaccard(multisets[i], multisets[j]) >= 0.8
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(text, rng, num_edits):
    words = split_words(text)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("scale", [0.003, 1, 40])
@pytest.mark.parametrize("elements", [1, 7, 900])
def test_signature_match_rate_approximates_weighted_jaccard(scale, elements):
    weights = scale * np.random.default_rng(elements).exponential(size=(2, elements))
    keys = np.tile(np.arange(elements, dtype=np.uint64) * 7_919, 2)
    signatures = compute_signatures(
        WeightedSets(keys, weights.ravel(), np.array([elements] * 2)), 4_000
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.03)
    single_signature = compute_signatures(
        WeightedSets(keys[:elements], weights[1], np.array([elements])), 4_000
    )
    assert (single_signature == signatures[1]).all()


def test_clusters_match_brute_force(spark):
    rng = random.Random(5)
    passage = prose("passage", 100)
    texts = [prose(n) for n in range(30)] + [
        prose(0),
        prose(1).upper(),
        "a b",
        "A  b",
        "a b c",
    ]
    texts += [
        apply_random_edits(prose(n % 3, 200), rng, rng.randrange(7)) for n in range(60)
    ]
    texts += [f"{passage} {prose(100 + n, 8 + n)}" for n in range(50)]
    texts += ["a b c d e " * n for n in (2, 9, 10, 30)]
    for _ in range(12):
        texts.append(
            apply_random_edits(
                texts[-1] if "edit" in texts[-1] else prose("chain", 150), rng, 3
            )
        )
    rng.shuffle(texts)

    rows_by_id = collect_by_id(
        find_duplicate_clusters(documents(spark, make_numbered_docs(texts)))
    )
    expected = brute_force_clusters(list(map(shingles, texts)))
    assert [rows_by_id[n]["class_id"] for n in range(len(texts))] == expected
    assert {n for n, row in rows_by_id.items() if row["kept"]} == set(expected)


@pytest.fixture
def link_one_group(spark, monkeypatch):
    """Provide a function that clusters sets within a single large group.

    It returns the cluster IDs and the number of sets that fell back to tiled comparison.
    """
    tiled_counts = []

    def spy_links_in_tiles(members_df, *args):
        tiled_counts.append(members_df.count())
        return tile_links.links_in_tiles(members_df, *args)

    def cluster_sets(sets):
        nodes = list(range(len(sets)))
        members_df = make_df_from_columns(spark, group=[0] * len(sets), node=nodes)
        items_df = make_df_from_columns(
            spark, node=nodes, items=sets, size=list(map(len, sets))
        )
        roots = dict(
            bucket_links.link_within_groups(members_df, items_df, 0.8).collect()
        )
        return [roots.get(node, node) for node in nodes], sum(tiled_counts)

    monkeypatch.setattr(bucket_links, "links_in_tiles", spy_links_in_tiles)
    monkeypatch.setattr(tile_links, "SETS_PER_BLOCK", 16)
    return cluster_sets


def test_tiled_fallback_finds_all_links_when_pivots_and_bounds_cannot_prune(
    link_one_group,
):
    rng = random.Random(6)
    sets = [rng.sample(range(17), 9) for _ in range(300)]
    cluster_ids, num_tiled = link_one_group(sets)
    assert cluster_ids == brute_force_clusters(list(map(Counter, sets)))
    assert 50 < len(set(cluster_ids)) < 250 and num_tiled == 300


def test_large_group_of_near_duplicates_and_shared_passages_skips_tiled_fallback(
    link_one_group,
):
    def make_items(block_id, size):
        return list(range(1_000 * block_id, 1_000 * block_id + size))

    passage = make_items(0, 60)
    near_duplicates = [
        passage + make_items(1 + n % 2, 40) + make_items(10 + n, 3)
        for n in range(2_000)
    ]
    non_duplicates = [
        passage + make_items(5_000 + n, 10 + n % 50) for n in range(2_000)
    ]
    cluster_ids, num_tiled = link_one_group(non_duplicates + near_duplicates)
    assert cluster_ids == [*range(2_000), *[2_000, 2_001] * 1_000]
    assert num_tiled == 0


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    docs = documents(spark, edge_case_documents(), clashing=True)
    cluster_sizes = Counter(
        row.class_id for row in find_duplicate_clusters(docs).collect()
    )
    assert cluster_sizes == {
        1: 4,
        4: 1,
        5: 1,
        6: 1,
        7: 2,
        9: 3,
        10: 2,
        None: 1,
        -(2**62): 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.exceptAll(docs).isEmpty()
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        **dict.fromkeys(cluster_sizes, 1),
        10: 2,
    }
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
