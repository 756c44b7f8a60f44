"""Tests for toxicity classification and language identification on held-out and synthetic documents."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import queries
from patronage.llm.language import codewords, identify_languages, train_language_model
from patronage.llm.subwords import Bags, SubwordConfig
from patronage.llm.tables import read_documents, read_labels
from patronage.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from patronage.llm.training import SampleLimits, fit_on_sample, select_text_sizes
from patronage.sources.tables import create_literal_table
from tests.llm.corpora import (
    create_corpus,
    preserves_conflicting_columns,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

# Synthetic toxic terms and per-language vocabularies.
INSULTS = ["blockheaded", "nincompoop", "scoundrelly"]
LANGUAGES = {
    "aa": ["mama", "nana", "lala", "amna", "alma"],
    "ee": ["trek", "step", "pest", "rest", "kept"],
    "ru": ["дом", "мир", "сад", "рис", "дар"],
    "zh": ["山水", "日月火", "水木金土", "月山"],
}


def test_bags_means_averages_subword_weights_and_spread_is_its_transpose():
    subwords = SubwordConfig(lengths=(2, 3), bucket_bits=10)
    rng = np.random.default_rng(0)
    bags = Bags.of([["ab", "", "wxyz"], ["Ab, ab wxyz!"]], subwords)
    weights = rng.normal(size=subwords.buckets)
    text_values = rng.normal(size=4)
    short_mean, empty_mean, long_mean, mixed_mean = bags.means(weights)
    assert (empty_mean, mixed_mean) == pytest.approx(
        (0, (2 * 6 * short_mean + 10 * long_mean) / 22)
    )
    assert bags.means(weights) @ text_values == pytest.approx(
        bags.spread(text_values, subwords.buckets) @ weights, rel=1e-5
    )


def test_sample_respects_limits_keeps_rare_class_and_is_independent_of_partitioning(
    spark,
):
    def draw_sample(num_partitions, limits):
        docs = create_corpus(
            spark, [f"text {i:05}" for i in range(300)], num_partitions
        )
        labelled_df = select_text_sizes(docs.union(docs)).withColumn(
            "label", (F.col("doc_id") < 4).cast("int")
        )
        return fit_on_sample(
            docs,
            labelled_df,
            lambda sample: (sample.texts.to_pylist(), sample.weights.sum()),
            limits,
        )

    texts, total_weight = draw_sample(1, SampleLimits(rows=40, text_bytes=10_000))
    assert len(set(texts)) == 40 and {f"text {i:05}" for i in range(4)} < set(texts)
    assert total_weight == pytest.approx(300)
    assert draw_sample(5, SampleLimits(rows=40, text_bytes=205))[0] == texts[:20]


@pytest.fixture(scope="module")
def insults(spark):
    rows = [
        (n, f"{generate_text(n, 40)} {INSULTS[n % 3] if n % 5 == 0 else ''}")
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(410)] + [(0, 1), (1, None), (None, 1)]
    docs = with_conflicting_columns(
        create_corpus(
            spark, [*rows, rows[0], (400, None), (401, ""), (None, "nameless")]
        )
    )
    labels_df = create_literal_table(spark, labels, "doc_id bigint, toxic int")
    return train_toxicity_model(docs, labels_df, subwords=SubwordConfig((3, 4, 5), 18))


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_corpus_dir):
    scored_df = queries.toxicity(spark, large_corpus_dir).join(
        read_labels(spark, large_corpus_dir), "doc_id"
    )
    confusion_matrix = Counter(
        scored_df.filter("held_out").select("toxic", "predicted").collect()
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_toxicity_model_generalises_to_unseen_misspellings(insults):
    unseen_words = "bl0ckheaded", "NINCOMPOOOP", "skoundrelly", "tulip"
    scores = insults.scores(
        [f"{generate_text(999, 25)} {word}" for word in unseen_words]
    )
    assert scores[:3].min() > 0.3 and scores[3] < 0.1


def test_toxicity_scoring_handles_edge_case_rows(spark, insults):
    text_with_toxic_suffix = (
        f"{generate_text(1, 250_000)} {generate_text(2, 20_000, INSULTS)}"
    )
    cases = [
        (1, None, 0),
        (2, "", 0),
        (3, "?!", 0),
        (None, INSULTS[0], 1),
        (5, text_with_toxic_suffix, 1),
    ]
    cases += [(4, INSULTS[1], 1)] * 2
    docs = with_conflicting_columns(
        create_corpus(spark, [case[:2] for case in cases])
    ).withColumn("score", F.lit("old"))
    rows = score_toxicity(docs, insults).collect()
    assert Counter((row.doc_id, row.predicted) for row in rows) == Counter(
        case[::2] for case in cases
    )
    assert {row.score for row in rows if not row.predicted} == {
        0
    } and preserves_conflicting_columns(rows)
    assert {
        row.doc_id: row.score for row in drop_toxic(docs, insults).collect()
    } == dict.fromkeys([1, 2, 3], "old")


def test_toxicity_scoring_has_no_shuffle_and_evaluates_udf_once(
    spark, corpus_dir, insults
):
    plan = get_executed_plan(score_toxicity(read_documents(spark, corpus_dir), insults))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_drop_toxic_keeps_all_documents_without_positive_labels(spark, labels):
    docs = create_corpus(spark, INSULTS)
    labels = create_literal_table(spark, labels, "doc_id bigint, toxic int")
    assert (
        drop_toxic(
            docs, train_toxicity_model(docs, labels, subwords=SubwordConfig((3,), 8))
        ).count()
        == 3
    )


@pytest.fixture(scope="module")
def tongues(spark):
    rows = [
        (n, generate_text(n, 20, vocabulary), lang)
        for lang, vocabulary in LANGUAGES.items()
        for n in range(10)
    ]
    rows += [
        rows[0],
        (None, "mama", "aa"),
        (20, None, "xx"),
        (21, "", "xx"),
        (22, "trek", None),
    ]
    return train_language_model(
        with_conflicting_columns(
            create_literal_table(spark, rows, "doc_id bigint, text string, lang string")
        )
    )


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions_df = (
        queries.language_id(spark, corpus_dir)
        .filter("held_out")
        .join(read_documents(spark, corpus_dir), "doc_id")
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions_df.collect()]) > 0.99
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 4), (4, 4), (9, 8), (64, 32), (200, 20)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    assert (
        min(
            (left != right).sum()
            for left, right in combinations(codewords(languages), 2)
        )
        >= distance
    )


def test_decoding_corrects_single_bit_errors(tongues):
    for language_index, codeword in enumerate(tongues.codewords):
        single_bit_errors = 4.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert set(tongues.decode(single_bit_errors).argmax(axis=1)) == {language_index}


def test_evenly_mixed_languages_are_flagged_ambiguous(spark, tongues):
    mixed_texts = [
        " ".join(LANGUAGES["aa"] * repeats + LANGUAGES["ee"] * (20 - repeats))
        for repeats in range(21)
    ]
    rows = (
        identify_languages(create_corpus(spark, mixed_texts), tongues)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in (rows[0], rows[-1])] == [
        ("ee", False),
        ("aa", False),
    ]
    assert {
        frozenset((row.lang_pred, row.runner_up)) for row in rows if row.ambiguous
    } == {frozenset(("aa", "ee"))}


def test_language_id_handles_edge_case_rows(spark, tongues):
    mostly_ru_text = f"{generate_text(1, 5_000, LANGUAGES['aa'])} {generate_text(2, 300_000, LANGUAGES['ru'])}"
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ½!", "und"),
        (None, "火山水月", "zh"),
        (5, mostly_ru_text, "ru"),
    ]
    cases += [(4, "STEP", "ee")] * 2
    rows = identify_languages(
        with_conflicting_columns(create_corpus(spark, [case[:2] for case in cases])),
        tongues,
    ).collect()
    assert Counter((row.doc_id, row.lang_pred) for row in rows) == Counter(
        case[::2] for case in cases
    )
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )
    assert preserves_conflicting_columns(rows)


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0, None, True)), ("aa", ("aa", 1, None, False))]
)
def test_runner_up_is_null_with_fewer_than_two_languages(spark, lang, expected):
    docs = create_corpus(spark, ["mama"]).withColumn("lang", F.lit(lang).cast("string"))
    assert identify_languages(docs, train_language_model(docs)).first()[3:] == expected
