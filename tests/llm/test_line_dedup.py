import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm import staging
from patronage.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpora import (
    VOCABULARY,
    create_corpus,
    replace_random_words,
    jaccard,
    preserves_conflicting_columns,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)


def brute_force_line_dedup(texts, threshold):
    seen, cleaned = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            words = set(tokenize_words(line))
            if not (
                words
                and any(jaccard(words, seen_words) >= threshold for seen_words in seen)
            ):
                kept_lines.append(line)
            seen.append(words)
        cleaned.append("\n".join(kept_lines))
    return cleaned


def generate_near_threshold_lines():
    """Generate texts from groups of similar lines of varied length, adding and removing up to 25% of each line's words."""
    rng, lines = random.Random(1), []
    for size in (1, 4, 5, 9, 10, 16, 26, 42, 60, 64, 68, 110, 300):
        base_words = rng.sample(VOCABULARY[:600], size)
        for _ in range(30):
            kept_words = rng.sample(base_words, size - rng.randint(0, size // 4))
            lines.append(
                " ".join(
                    kept_words + rng.sample(VOCABULARY[:600], rng.randint(0, size // 4))
                )
            )
    base_line = generate_text(2, 40)
    lines += [
        replace_random_words(base_line, seed, 1 + seed % 5) for seed in range(150)
    ]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


@pytest.mark.parametrize(
    "threshold, waves, family_size", [(0.8, 3, 3), (0.65, 1, 10_000)]
)
def test_dedup_lines_matches_brute_force(spark, threshold, waves, family_size):
    texts = generate_near_threshold_lines()
    result = (
        dedup_lines(create_corpus(spark, texts), threshold, waves, family_size)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == brute_force_line_dedup(texts, threshold)
    assert 100 < sum(row.lines_removed for row in result) < 530


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans, write_table = [], staging.write_table

    def write_table_spy(df, path):
        plans.append(get_executed_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(staging, "write_table", write_table_spy)
    long_line = generate_text(3, 30_000)
    cases = [
        (1, "a b c d\n\n---\nÉté  ÉTÉ!", "a b c d\n\n---\nÉté  ÉTÉ!", 0),
        (2, "D, C, B, A, e\n\n---\nété\na b c", "\n---\na b c", 2),
        (10, "𐐀 😀\n𐐨\n😀\n😀", "𐐀 😀\n😀\n😀", 1),
        (3, None, None, 0),
        (4, "", "", 0),
        (None, "a b c d", "a b c d", 0),
        (5, "twice here\ntwice here", "twice here", 1),
        (5, "twice here\ntwice here", "twice here", 1),
        (6, "a b c d\nfirst text", "first text", 1),
        (6, "second one\na b c d", "second one", 1),
        (-7, long_line, long_line, 0),
        (8, replace_random_words(long_line, 4, 50), "", 1),
        (9, "again\n" * 20_000, "again\n", 19_999),
    ]
    deduped_df = dedup_lines(
        with_conflicting_columns(create_corpus(spark, [case[:2] for case in cases])),
        waves=1,
    )
    rows = deduped_df.collect()
    assert Counter(
        (row.doc_id, row.text, row.lines_removed) for row in rows
    ) == Counter(c[:1] + c[2:] for c in cases)
    assert preserves_conflicting_columns(rows)
    assert not any(
        operator in plan
        for plan in [*plans, get_executed_plan(deduped_df)]
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_ignores_word_order_and_repetition(spark):
    rng, words = random.Random(5), VOCABULARY[:12]
    texts = [
        " ".join(rng.sample(words, 12) + rng.sample(words, i % 3)) for i in range(300)
    ]
    result = (
        dedup_lines(create_corpus(spark, [*texts, "x y", "y x x"]), waves=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [texts[0], *[""] * 299, "x y", ""]


def test_detects_minimum_overlap_for_every_length_pair(spark):
    length_pairs = [
        (size, longer)
        for size in range(1, 72)
        for longer in range(size, size * 5 // 4 + 1)
    ]
    texts = []
    for i, sizes in enumerate(length_pairs):
        overlap = math.ceil(sum(sizes) * 4 / 9)
        # Repeat the shared words to raise their frequency, so the lines only match at the very end of their prefixes.
        shared_words = [f"s{i}x{n}" for n in range(overlap)] * 8
        unique_words = (
            [f"{side}{i}x{n}" for n in range(size - overlap)]
            for side, size in zip("ab", sizes)
        )
        lines = [" ".join(shared_words + words) for words in unique_words]
        texts.append("\n".join(lines if i % 2 else reversed(lines)))
    result = (
        dedup_lines(create_corpus(spark, texts), waves=2).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [text.split("\n")[0] for text in texts]


def test_few_shared_words_form_no_family_and_word_hashes_are_not_staged(
    spark, monkeypatch
):
    staged_row_counts = {}
    write_table = staging.write_table

    def write_table_spy(df, path):
        staged_df = write_table(df, path)
        staged_row_counts.update(
            {
                column: staged_df.count()
                for column in ("family", "tokens")
                if column in staged_df.columns
            }
        )
        return staged_df

    monkeypatch.setattr(staging, "write_table", write_table_spy)
    words = [
        row.text
        for row in create_corpus(spark, [f"w{n}" for n in range(403)])
        .orderBy(F.xxhash64("text"))
        .collect()
    ]
    texts = [" ".join(words[:3] + words[start::40]) for start in range(3, 43)]
    result = (
        dedup_lines(create_corpus(spark, [*texts, f"{texts[0]} more"]), waves=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [*texts, ""]
    assert staged_row_counts == {"family": 0}


def test_drop_repeated_lines_preserves_schema_and_drops_only_emptied_documents(spark):
    docs = with_conflicting_columns(
        create_corpus(spark, ["one two", "one two\n", "one two\nthree", "", None])
    )
    result = drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert {row.doc_id: row.text for row in result.collect()} == {
        0: "one two",
        2: "three",
        3: "",
        4: None,
    }


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(create_corpus(spark, ["a"]), threshold=0)
