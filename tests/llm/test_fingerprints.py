from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_documents,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    VOCABULARY,
    create_corpus,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)

TEXT_PAIRS = [
    ("a", "a a a a"),
    ("a " * 9 + "b", "a " + "b " * 9),
    ("a " * 500 + "b " * 40, "a " * 300 + "c " * 70),
    ("a b c", "d e f"),
    (generate_text(1, 400, VOCABULARY[:30]), generate_text(2, 250, VOCABULARY[:40])),
    (generate_text(3, 2000), generate_text(3, 1000) + " " + generate_text(4, 1000)),
]


def test_collision_rate_approximates_weighted_jaccard_similarity():
    num_samples = 2000
    fingerprints = compute_fingerprints(
        [text for pair in TEXT_PAIRS for text in pair], num_samples
    )
    for pair, left, right in zip(TEXT_PAIRS, fingerprints[::2], fingerprints[1::2]):
        left_counts, right_counts = (Counter(tokenize_words(text)) for text in pair)
        expected = (left_counts & right_counts).total() / (
            left_counts | right_counts
        ).total()
        assert (left == right).mean() == pytest.approx(
            expected, abs=4 * (expected * (1 - expected) / num_samples) ** 0.5
        )


def test_bigrams_are_order_sensitive_and_seed_changes_fingerprints():
    texts = ["a b c d", "D, C, B, A"]
    unigram_fingerprints = compute_fingerprints(texts)
    bigram_fingerprints = compute_fingerprints(texts, term_words=2)
    assert (unigram_fingerprints[0] == unigram_fingerprints[1]).all() and (
        bigram_fingerprints[0] != bigram_fingerprints[1]
    ).all()
    assert (unigram_fingerprints != compute_fingerprints(texts, seed=1)).any()


def test_fingerprint_depends_only_on_full_document_text(spark):
    long_text = generate_text(5, 250_000)
    rows = [(1, None), (2, ""), (3, "?"), (None, "a b"), (4, "a b"), (4, "a b")]
    rows += [(5, long_text), (6, long_text + " z" * 50_000)]
    result_rows = fingerprint_documents(
        with_conflicting_columns(create_corpus(spark, rows))
    ).collect()
    assert len(result_rows) == len(rows) and preserves_conflicting_columns(result_rows)
    assert all(
        row.fingerprint == compute_fingerprints([row.text or ""])[0].tolist()
        for row in result_rows
    )
    by_id = {row.doc_id: row.fingerprint for row in result_rows}
    assert (
        by_id[1] == by_id[2] == by_id[3] == [0] * NUM_SAMPLES and by_id[5] != by_id[6]
    )


def test_similarity_is_fraction_of_matching_positions(spark):
    assert (
        spark.range(1)
        .select(fingerprint_similarity(F.lit([1, 2, 3, 4]), F.lit([1, 3, 2, 5])))
        .first()[0]
        == 0.25
    )
