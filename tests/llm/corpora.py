"""Synthetic test documents and pure-Python reference implementations for verifying the operators."""

import random
import re
from itertools import product

from patronage.sources.tables import create_literal_table

VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "bdfgklmnprst", "aeiou")
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "place",
    "version",
    "size",
    "found_facts",
    "filter_word",
    "label",
    "row",
    "partition",
    "a.b",
)


def generate_text(seed, num_words, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(VOCABULARY) + "x"
    return " ".join(words)


def create_corpus(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text) pairs, or from plain texts, which get IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_literal_table(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' as `{name}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows):
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def get_shingles(text, shingle_size=5):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
