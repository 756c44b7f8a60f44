import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.arrays import sizes_to_offsets, mix64
from patronage.llm.substring_dedup import PassageDedupConfig, dedup_passages
from patronage.llm.tables import read_documents
from patronage.llm.windows import build_cartesian_tree_nodes, build_compact_windows
from patronage.sources.folders import exists, write_table
from tests.llm.corpora import (
    create_corpus,
    replace_random_words,
    jaccard,
    preserves_conflicting_columns,
    get_executed_plan,
    generate_text,
    get_shingles,
    with_conflicting_columns,
    tokenize_words,
)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=40), max_size=4), st.integers(1, 8)
)
def test_compact_windows_match_brute_force_min_hashes(texts, width):
    hashes = mix64(np.array([token for text in texts for token in text], np.uint64))
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))
    windows = zip(*build_compact_windows(hashes, offsets, width))
    assert [
        (text_idx, start, min_hash)
        for text_idx, min_hash, first, last in windows
        for start in range(first, last + 1)
    ] == [
        (text_idx, start, hashes[start : start + width].min())
        for text_idx in range(len(texts))
        for start in range(offsets[text_idx], offsets[text_idx + 1] - width + 1)
    ]


def test_window_count_is_about_twice_text_length_over_width():
    hashes = mix64(np.arange(1, 200_001, dtype=np.uint64))
    assert build_cartesian_tree_nodes(hashes, np.array([0, len(hashes)]), 49).shape[
        1
    ] == pytest.approx(8000, rel=0.03)


def find_duplicate_chars(texts, min_words):
    """Return each text's character offsets covered by word n-grams that also occur in an earlier text."""
    seen, duplicate_offsets = set(), []
    for text in texts:
        word_spans, words = [
            match.span() for match in re.finditer(r"\w+", text)
        ], tokenize_words(text)
        ngrams = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        duplicate_offsets.append(
            {
                pos
                for start in starts
                for pos in range(
                    word_spans[start][0], word_spans[start + min_words - 1][1]
                )
            }
        )
        seen.update(ngrams)
    return duplicate_offsets


def test_removes_only_exact_duplicates_when_earliest_documents_contain_fragments(spark):
    words = generate_text(1, 70).split()
    texts = [
        f"{generate_text(10 + start, 60)} {' '.join(words[start : start + 30])} {generate_text(110 + start, 60)}"
        for start in range(0, 41, 10)
    ]
    for i, passage in enumerate(
        [
            " ".join(words),
            generate_text(2, 49),
            generate_text(3, 50),
            generate_text(4, 51),
            generate_text(5, 400),
        ]
        * 8
    ):
        texts.append(
            f"{generate_text(1000 + i, i * 3)} {passage} {generate_text(2000 + i, i % 4 * 30)}".strip()
        )
    rows = dedup_passages(create_corpus(spark, texts)).orderBy("doc_id").collect()
    for row, text, duplicate_offsets in zip(
        rows, texts, find_duplicate_chars(texts, 50), strict=True
    ):
        assert row.text == "".join(
            char for pos, char in enumerate(text) if pos not in duplicate_offsets
        )
        assert row.chars_removed == len(duplicate_offsets)
        assert all(
            text[span.start : span.end] in texts[span.source_id]
            for span in row.passages
        )
    assert sum(row.chars_removed > 0 for row in rows) == 28


def test_sample_corpus_removals_cover_exact_duplicates_and_match_their_sources(
    spark, corpus_dir
):
    docs = read_documents(spark, corpus_dir).selectExpr(
        "doc_id", "text", "text AS original"
    )
    rows = sorted(dedup_passages(docs).collect())
    duplicate_offsets_per_doc = find_duplicate_chars([row.original for row in rows], 50)
    for row, duplicate_offsets in zip(rows, duplicate_offsets_per_doc):
        assert duplicate_offsets <= {
            pos for span in row.passages for pos in range(span.start, span.end)
        }
        assert len(row.original) - len(row.text) == row.chars_removed
        for span in row.passages:
            passage = row.original[span.start : span.end]
            source = rows[span.source_id].original
            assert span.source_id < row.doc_id and len(tokenize_words(passage)) >= 50
            assert len(get_shingles(passage) & get_shingles(source)) >= 0.8 * len(
                get_shingles(passage)
            )


def test_removes_near_duplicate_without_long_exact_match(spark):
    passage = generate_text(6, 179)

    def replace_every_nth_word(step):
        return " ".join(
            f"new{step}" if i % step == step - 1 else word
            for i, word in enumerate(passage.split())
        )

    texts = [
        f"{generate_text(7, 80)} {passage}",
        f"Before: {replace_every_nth_word(45)}; after",
        replace_every_nth_word(12),
    ]
    original, near_duplicate, dissimilar = (
        dedup_passages(create_corpus(spark, texts)).orderBy("doc_id").collect()
    )
    assert (original.text, near_duplicate.text, dissimilar.text) == (
        texts[0],
        "Before: ; after",
        texts[2],
    )
    assert [(span.source_id, span.similarity) for span in near_duplicate.passages] == [
        (0, 160 / 190)
    ]


def find_near_duplicate_chars(texts):
    """Return each text's character offsets covered by near-duplicate 50-word windows.

    A window counts if an earlier text has a similar window that contains its first and last shingles.
    """
    seen, duplicate_offsets = set(), []
    for text in texts:
        word_spans, words = [
            match.span() for match in re.finditer(r"\w+", text)
        ], tokenize_words(text)
        shingles = [
            " ".join(words[start : start + 5]) for start in range(len(words) - 4)
        ]
        windows = [
            frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)
        ]
        starts = [
            start
            for start, window in enumerate(windows)
            if any(
                {shingles[start], shingles[start + 45]} <= other
                and jaccard(window, other) >= 0.8
                for other in seen
            )
        ]
        duplicate_offsets.append(
            {
                pos
                for start in starts
                for pos in range(word_spans[start][0], word_spans[start + 49][1])
            }
        )
        seen.update(windows)
    return duplicate_offsets


@pytest.mark.parametrize("block_bytes", [None, 4000])
def test_removes_near_duplicates_when_earliest_document_is_another_variant(
    spark, monkeypatch, block_bytes
):
    if block_bytes:
        monkeypatch.setattr("patronage.llm.substring_dedup._BLOCK_BYTES", block_bytes)

    def replace_words_at(passage, *positions):
        return " ".join(
            "changed" if i in positions else word
            for i, word in enumerate(passage.split())
        )

    # The passages and their corrupted variants are synthetic test data.
    passages = [generate_text(seed, 80) for seed in range(300, 320)]
    texts = [
        text
        for passage in passages
        for text in (
            replace_words_at(passage, 33),
            passage,
            replace_words_at(passage, 40),
        )
    ]
    texts += [generate_text(320, 75), replace_words_at(generate_text(320, 75), 20, 52)]
    texts += [
        replace_random_words(generate_text(321, 120), seed, 1 + seed % 3)
        for seed in range(60)
    ] * 2
    rows = dedup_passages(create_corpus(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows[2:60:3]] == [""] * 20
    for row, text, duplicate_offsets in zip(
        rows, texts, find_near_duplicate_chars(texts), strict=True
    ):
        assert row.text == "".join(
            char for pos, char in enumerate(text) if pos not in duplicate_offsets
        )
        assert row.chars_removed == len(duplicate_offsets)
        assert all(
            span.source_id < row.doc_id and span.similarity >= 0.8
            for span in row.passages
        )


def test_deletes_staged_ngrams_windows_and_texts_after_last_use(spark, monkeypatch):
    columns_by_path, disk_snapshots = {}, []

    def write_table_spy(df, output_path):
        staged_df = write_table(df, output_path)
        columns_by_path[output_path] = df.columns
        disk_snapshots.append(
            Counter(
                column
                for path, columns in columns_by_path.items()
                if exists(spark, path)
                for column in columns
            )
        )
        return staged_df

    monkeypatch.setattr("patronage.llm.staging.write_table", write_table_spy)
    passage = generate_text(12, 80)
    rows = (
        dedup_passages(create_corpus(spark, [passage, f"Before: {passage}; after"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [passage, "Before: ; after"]
    # Starting at the first table with a `piece` column, count the tables on disk with full texts and with windows or n-grams.
    split_counts, *search_counts = [
        (snapshot["text"], snapshot["hash_number"])
        for snapshot in disk_snapshots
        if snapshot["piece"]
    ]
    assert split_counts == (1, 1)
    assert set(search_counts) == {(0, 0)}


def test_splitting_does_not_rescan_text_per_piece(spark, monkeypatch):
    split_plans = []

    def write_table_spy(df, output_path):
        staged_df = write_table(df, output_path)
        if "piece" in df.columns:
            split_plans.append(get_executed_plan(df))
        return staged_df

    monkeypatch.setattr("patronage.llm.staging.write_table", write_table_spy)
    passage = generate_text(13, 60)
    long_text = generate_text(14, 40_000)
    rows = (
        dedup_passages(create_corpus(spark, [passage, f"{long_text} {passage}"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [passage, f"{long_text} "]
    assert split_plans and not any("substring(" in plan for plan in split_plans)


def test_handles_text_whose_windows_span_multiple_arrow_batches(spark):
    # The corrupted variants are synthetic test data.
    texts = [
        f"{'😀' * seed} {replace_random_words(generate_text(15, 120), seed, 1 + seed % 3)}"
        for seed in range(12)
    ] * 2
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 7)
    try:
        rows = dedup_passages(create_corpus(spark, texts)).orderBy("doc_id").collect()
    finally:
        spark.conf.unset(conf_key)
    for row, text, duplicate_offsets in zip(
        rows, texts, find_near_duplicate_chars(texts), strict=True
    ):
        assert row.text == "".join(
            char for pos, char in enumerate(text) if pos not in duplicate_offsets
        )


def test_handles_edge_case_rows(spark):
    passage = generate_text(8, 60)
    repeated_text = f"{generate_text(9, 60)} {generate_text(9, 60)}"
    long_text = generate_text(11, 250_000)
    cases = [
        (1, passage, passage),
        (1, passage, passage),
        (2, f"😀 é «{passage.upper().replace(' ', ', ')}» 😀", "😀 é «» 😀"),
        (2, "same id but another text", "same id but another text"),
        (3, passage, ""),
        (3, passage, ""),
        (None, passage, passage),
        (4, None, None),
        (5, "", ""),
        (6, repeated_text, repeated_text),
        (7, f"{long_text} {passage}", f"{long_text} "),
        (8, "la " * 100_000, "la " * 100_000),
        (9, "la " * 60_000, " "),
    ]
    rows = dedup_passages(
        with_conflicting_columns(create_corpus(spark, [case[:2] for case in cases]))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        case[::2] for case in cases
    )
    assert preserves_conflicting_columns(rows)


def test_rejects_min_hashes_greater_than_hashes():
    with pytest.raises(ValueError, match="min_hashes"):
        PassageDedupConfig(hashes=2, min_hashes=3)
