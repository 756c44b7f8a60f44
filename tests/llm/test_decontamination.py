import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import queries
from patronage.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from patronage.llm.tables import read_benchmark, read_documents
from patronage.llm.wand import BlockMaxIndex
from patronage.sources.tables import create_literal_table
from tests.llm.corpora import (
    create_corpus,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)

BENCHMARK_ITEMS = [
    generate_text(100 + i, num_words)
    for i, num_words in enumerate([8, 14, 30, 39, 60, 64, 65, 400])
]


def create_benchmark(spark, rows):
    return create_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6), st.integers(1, 9), st.integers(0, 12), st.floats(0.05, 1.2)
)
def test_index_search_matches_brute_force_scoring(
    seed, block_size, long_list_threshold, threshold
):
    rng = np.random.default_rng(seed)
    term_probabilities = 1 / np.arange(1, 61)
    weights = (
        rng.random((40, 60))
        * (rng.random((40, 60)) < term_probabilities)
        * (0.32 - 0.3 * term_probabilities)
    )
    query_matrix = rng.random((25, 70)) < rng.random((25, 1))
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(
        terms, entries, weights[entries, terms], block_size, long_list_threshold
    )
    query_ids, query_terms = np.nonzero(query_matrix)
    hit_batches = index.search(
        np.tile(query_ids, 2), index.term_numbers(np.tile(query_terms, 2)), threshold
    )
    hits = sorted(hit for batch in hit_batches for hit in zip(*batch))
    scores = query_matrix[:, :60] @ weights.T
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
    assert [hit[2] for hit in hits] == pytest.approx(
        scores[scores >= threshold].tolist()
    )


@pytest.mark.parametrize(
    "rules", [DecontaminationConfig(), DecontaminationConfig(shard_words=250)]
)
def test_finds_items_at_any_offset_without_false_positives(spark, rules):
    injected_items = [
        (item_id, offset)
        for item_id in range(len(BENCHMARK_ITEMS))
        for offset in (0, 1, 63, 64, 100, 127, 700)
    ]
    texts = [
        f"{generate_text(n, offset)} {BENCHMARK_ITEMS[item_id]} {generate_text(-n - 500, n % 3 * 70)}"
        for n, (item_id, offset) in enumerate(injected_items)
    ]
    reordered_texts = [" ".join(sorted(item.split())) for item in BENCHMARK_ITEMS]
    docs = create_corpus(
        spark,
        texts
        + reordered_texts
        + [generate_text(seed, 300) for seed in range(200, 230)],
    )
    expected = [
        (doc_id, item_id, 1.0, 1.0, 1.0)
        for doc_id, (item_id, _) in enumerate(injected_items)
    ]
    assert (
        sorted(
            map(
                tuple,
                find_leaks(
                    docs, create_benchmark(spark, BENCHMARK_ITEMS), rules
                ).collect(),
            )
        )
        == expected
    )


def test_question_and_answer_overlaps_are_computed_separately(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 20)
    rows = [
        (1, question, answer),
        (2, generate_text(3, 20), "yes it is so"),
        (3, generate_text(4, 16), None),
    ]
    items = create_literal_table(
        spark, rows, "item_id bigint, question string, answer string"
    )
    edited_question = question.replace(question.split()[15], "changed").upper()
    texts = [
        question,
        answer,
        f"{edited_question}?\n{answer}",
        "yes it is so",
        question[:49],
        generate_text(4, 16),
    ]
    leaks = find_leaks(create_corpus(spark, texts), items).drop("score").collect()
    assert sorted(map(tuple, leaks)) == [
        (0, 1, 1, 0),
        (1, 1, 0, 1),
        (2, 1, 29 / 30, 1),
        (5, 3, 1, 0),
    ]


@pytest.mark.parametrize(
    "rules", [DecontaminationConfig(), DecontaminationConfig(shard_words=250)]
)
def test_flags_any_13_gram_overlap_but_no_12_gram_overlap(spark, rules):
    item_words = {item_id: BENCHMARK_ITEMS[item_id].split() for item_id in (4, 6, 7)}
    excerpts = [
        (item_id, start, size)
        for item_id in item_words
        for size in (12, 13)
        for start in range(len(item_words[item_id]) - size + 1)
    ]
    texts = [
        f"{generate_text(1000 + n, n % 140)} quote {' '.join(item_words[item_id][start : start + size])} unquote {generate_text(5000 + n, n % 50)}"
        for n, (item_id, start, size) in enumerate(excerpts)
    ]
    leaks = find_leaks(
        create_corpus(spark, texts), create_benchmark(spark, BENCHMARK_ITEMS), rules
    ).collect()
    assert sorted(leak[:2] for leak in leaks) == [
        (n, item_id) for n, (item_id, _, size) in enumerate(excerpts) if size == 13
    ]


def test_mid_item_excerpt_is_flagged_with_partial_score_and_overlaps(spark):
    item = " ".join(f"word{i}" for i in range(59))
    excerpt = " ".join(item.split()[13:53])
    (leak,) = find_leaks(
        create_corpus(spark, [f"Before: {excerpt}; after"]),
        create_benchmark(spark, [item]),
    ).collect()
    assert (leak.question_overlap, leak.answer_overlap) == (27 / 40, 13 / 19)
    assert leak.score == pytest.approx(13 / 19)


def test_decontamination_handles_edge_case_rows(spark):
    too_short_items = (3, None), (4, ""), (5, "no")
    items = create_benchmark(
        spark,
        [
            (1, BENCHMARK_ITEMS[2]),
            (1, BENCHMARK_ITEMS[2]),
            (2, BENCHMARK_ITEMS[2]),
            (None, BENCHMARK_ITEMS[3]),
            *too_short_items,
        ],
    )
    long_text = f"{generate_text(5, 300_000)} {BENCHMARK_ITEMS[3]}"
    rows = [
        (1, None),
        (2, ""),
        (3, "no"),
        (4, BENCHMARK_ITEMS[2]),
        (4, BENCHMARK_ITEMS[2]),
        (4, "clean"),
        (None, BENCHMARK_ITEMS[2]),
        (5, long_text),
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    marked_rows = mark_contaminated(docs, items).collect()
    expected = {BENCHMARK_ITEMS[2]: [1, 2], long_text: [None]}
    assert len(marked_rows) == len(rows) and preserves_conflicting_columns(marked_rows)
    for row in marked_rows:
        assert [leak.item_id for leak in row.leaks] == expected.get(row.text, [])
        assert row.contaminated == (row.text in expected)
    assert {row.text for row in drop_contaminated(docs, items).collect()} == {
        None,
        "",
        "no",
        "clean",
    }


def test_empty_benchmark_keeps_all_documents(spark):
    assert drop_contaminated(
        create_corpus(spark, BENCHMARK_ITEMS), create_benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_sample_corpus_leaks_match_exact_substring_search(spark, large_corpus_dir):
    def load_normalised_texts(reader):
        return {
            row[0]: f" {' '.join(tokenize_words(row.text))} "
            for row in reader(spark, large_corpus_dir).collect()
        }

    items = load_normalised_texts(read_benchmark)
    docs = load_normalised_texts(read_documents)
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in docs.items()
    }
    assert (
        dict(
            queries.decontamination(spark, large_corpus_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
