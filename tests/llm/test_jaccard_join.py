import random
from collections import Counter

import numpy as np
import pytest

from patronage.llm import queries
from patronage.llm.components import UnionFind, connected_components
from patronage.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_join,
)
from patronage.llm.minhash import (
    BayesianPruner,
    ShingleSets,
    posterior_above,
    compute_minhash_signatures,
)
from patronage.llm.staging import staging
from patronage.sources.tables import create_literal_table
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    create_corpus,
    replace_random_words,
    jaccard,
    preserves_conflicting_columns,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)


def brute_force_clusters(texts):
    shingle_sets = [get_shingles(text) for text in texts]
    neighbors = [
        [
            j
            for j, other in enumerate(shingle_sets)
            if j != i and jaccard(shingles, other) >= 0.8
        ]
        for i, shingles in enumerate(shingle_sets)
    ]
    cluster_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += neighbors[node]
    cluster_sizes = Counter(cluster_ids.values())
    return [
        (
            node,
            cluster_ids[node],
            len(neighbors[node]),
            cluster_sizes[cluster_ids[node]],
        )
        for node in range(len(texts))
    ]


def generate_near_duplicate_texts():
    """Generate a large near-duplicate cluster, a chain, exact duplicates, borderline pairs and a widely shared passage."""
    base = generate_text(0, 200)
    passage = generate_text(1, 60)
    chain = [generate_text(2, 150)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(90)] + chain
    for seed in range(10, 60):
        text = generate_text(seed, 54)
        texts += [
            text,
            " ".join(text.split()[: 42 + seed % 5]),
            f"{passage} {generate_text(-seed - 100, 40)}",
        ]
    random.Random(3).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(block_signatures=9, block_texts=7, block_shingles=900),
    ],
)
def test_neighbor_counts_and_clusters_match_brute_force(spark, settings):
    texts = generate_near_duplicate_texts()
    assert sorted(
        map(tuple, jaccard_join(create_corpus(spark, texts), settings).collect())
    ) == brute_force_clusters(texts)


def test_sample_corpus_clusters_match_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.ngram_jaccard_join(spark, corpus_dir),
        queries.NGRAM_JACCARD_JOIN_SQL,
        corpus_dir,
    )


LONG_TEXT = generate_text(4, 250_000)
EDGE_CASE_ROWS = [
    (1, None, 1, 1),
    (2, "", 1, 1),
    (3, "?!", 3, 0),
    (4, "Two words", 4, 2),
    (5, "two, WORDS.", 4, 2),
    (None, "two words", 4, 2),
    (None, "nameless", None, 0),
    (6, "said twice", 6, 1),
    (6, "said twice", 6, 1),
    (6, "same id but another text", 6, 0),
    (7, LONG_TEXT, 7, 1),
    (8, replace_random_words(LONG_TEXT, 5, 900), 7, 1),
    (9, LONG_TEXT[: len(LONG_TEXT) * 3 // 4], 9, 0),
]


def test_assigns_expected_clusters_to_edge_case_rows(spark):
    result = jaccard_join(
        with_conflicting_columns(
            create_corpus(spark, [row[:2] for row in EDGE_CASE_ROWS])
        )
    )
    assert Counter(tuple(row[:3]) for row in result.collect()) == Counter(
        row[:1] + row[2:] for row in EDGE_CASE_ROWS
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    docs = with_conflicting_columns(
        create_corpus(spark, [row[:2] for row in EDGE_CASE_ROWS])
    )
    result = drop_near_duplicates(docs)
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter([1, 3, 4, None, 6, 6, 7, 9])
    assert result.dtypes == docs.dtypes and preserves_conflicting_columns(rows)


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    likelihood = similarity**22 * (1 - similarity) ** 10
    assert posterior_above(0.8, 22, 32) == pytest.approx(
        likelihood[similarity >= 0.8].sum() / likelihood.sum()
    )


@pytest.mark.parametrize("shared, expected", [(160, 2000), (100, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, expected):
    left_hashes, right_hashes = np.random.default_rng(0).integers(
        1 << 63, size=(2, 2000, 180), dtype=np.uint64
    )
    right_hashes[:, :shared] = left_hashes[:, :shared]
    signatures = compute_minhash_signatures(
        np.concatenate([left_hashes, right_hashes]).ravel(), np.arange(4001) * 180
    )
    assert (signatures[:2000] == signatures[2000:]).mean() == pytest.approx(
        shared / (360 - shared), abs=0.005
    )
    assert (
        BayesianPruner(0.8, 1e-6)
        .survivors(signatures, np.arange(4000).reshape(2, -1))
        .shape[1]
        == expected
    )


def test_exact_jaccard_counts_duplicate_shingles_once():
    shingle_sets = ShingleSets(
        np.array([1, 1, 2, 3, 2, 3, 3, 4, 9], np.uint64), np.array([4, 4, 1])
    )
    assert shingle_sets.jaccard(np.array([[0, 0], [1, 2]])).tolist() == [0.5, 0]


def test_union_find_merges_rows_with_same_node_id():
    union_find = UnionFind(np.array([9, 5, 5, -2, 7]))
    union_find.link(np.array([0, 2]), np.array([1, 3]))
    assert union_find.roots().tolist() == [-2, -2, -2, -2, 7]


@pytest.mark.parametrize("edges_per_task", [1, 7, 1000])
def test_connected_components_of_path_and_star_graphs(spark, edges_per_task):
    edges = [(node + 1, node) for node in range(12)] + [
        (999, node) for node in range(100, 200)
    ]
    with staging(spark, "test") as stage:
        edges_df = create_literal_table(spark, edges, "one bigint, other bigint")
        roots = dict(connected_components(edges_df, stage, edges_per_task).collect())
    assert roots == dict.fromkeys(range(13), 0) | dict.fromkeys(
        [*range(100, 200), 999], 100
    )
