from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import tokenizing
from patronage.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    dot_product_packing,
    pack_examples,
)
from patronage.llm.tables import read_documents
from patronage.llm.tokenizing import DEFAULT_TOKENIZER, Encoder, default_tokenizer_file
from patronage.sources.tables import create_literal_table
from tests.llm.corpora import create_corpus, generate_text, with_conflicting_columns

SPACES = [" ", " ", "  ", "\n", "\t", "\xa0", " ", "\x1f"]
EDGE_CASE_FRAGMENTS = [
    *SPACES,
    "a",
    "the",
    "'s",
    "'",
    "é",
    "7",
    ".",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(texts)
    expected = [encode_text(tokenizer, text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def validate_and_get_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for segments in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in segments), initial=0
        )
        assert [
            piece.offset for piece in segments
        ] == offsets and total_tokens <= limits.tokens
        assert (
            len(segments) <= limits.segments
            and sum(piece.loss_tokens for piece in segments) <= limits.loss_tokens
        )
    return list(sequences.values())


def count_packed_tokens(pieces):
    return Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )


def count_expected_tokens(examples):
    return Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in examples
        for pos, token in enumerate(ids)
    )


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_matches_tokenizer(encoder, tokenizer, texts)


def test_word_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 500)
    for seed in range(4):
        assert_matches_tokenizer(encoder, tokenizer, [generate_text(seed, 900)])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = Tokenizer.from_file(
        default_tokenizer_file().replace(DEFAULT_TOKENIZER, "word_bpe_49k.json")
    )
    assert_matches_tokenizer(
        Encoder(other_tokenizer), other_tokenizer, ["Some  Words, here", ""]
    )


def test_dot_product_packing_pairs_complementary_items():
    long_prompt, long_answer = [60, 1, 5], [40, 1, 35]
    bins, offsets = dot_product_packing(
        np.array([long_prompt] * 3 + [long_answer] * 3), np.array([100, 4, 40])
    )
    assert (bins.tolist(), offsets.tolist()) == (
        [0, 1, 2, 0, 1, 2],
        [40, 40, 40, 0, 0, 0],
    )


def test_packs_sample_corpus_losslessly_with_high_utilization(
    spark, corpus_dir, tokenizer
):
    docs = read_documents(spark, corpus_dir)
    pieces = pack_examples(docs).collect()
    assert count_packed_tokens(pieces) == count_expected_tokens(
        (doc.doc_id, [*encode_text(tokenizer, doc.text), 0]) for doc in docs.collect()
    )
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * len(
        validate_and_get_sequences(pieces, SequenceLimits())
    )


def test_instruction_packing_respects_all_limits_and_splits_only_oversized_examples(
    spark, tokenizer
):
    # The prompts and answers are synthetic test data.
    rows = [
        (n, generate_text(n, n * 7 % 45) or None, generate_text(-n, n * 5 % 17))
        for n in range(300)
    ]
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    examples = create_literal_table(
        spark, rows, "doc_id bigint, question string, text string"
    )
    pieces = pack_examples(
        examples, limits, prompt="question", end_id=50256, pool_pieces=40
    ).collect()
    encoded_examples = {
        n: (encode_text(tokenizer, prompt), [*encode_text(tokenizer, text), 50256])
        for n, prompt, text in rows
    }
    assert count_packed_tokens(pieces) == count_expected_tokens(
        (n, prompt + answer) for n, (prompt, answer) in encoded_examples.items()
    )
    assert max(map(len, validate_and_get_sequences(pieces, limits))) == 3
    for piece in pieces:
        prompt_length, answer_length = map(len, encoded_examples[piece.doc_id])
        assert piece.loss_tokens == sum(
            pos >= prompt_length
            for pos in range(piece.start, piece.start + piece.length)
        )
        assert (piece.length == piece.doc_tokens) == (
            prompt_length + answer_length <= 64 and answer_length <= 24
        )


def test_packs_all_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(1, 60_000)),
        *[(4, "again")] * 200,
    ]
    pieces = pack_examples(
        with_conflicting_columns(create_corpus(spark, rows))
    ).collect()
    assert count_packed_tokens(pieces) == count_expected_tokens(
        (doc_id, [*encode_text(tokenizer, text), 0]) for doc_id, text in rows
    )
    validate_and_get_sequences(pieces, SequenceLimits())


def test_sequences_are_assembled_in_order_and_padded(spark, tokenizer):
    limits = SequenceLimits(tokens=6)
    (sequence,) = assemble_sequences(
        pack_examples(create_corpus(spark, [(1, "a"), (1, "a")], 1), limits), limits, 9
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode_text(tokenizer, "a"),
        0,
    ] * 2 + [9, 9]
    assert [tuple(segment) for segment in sequence.segments] == [
        (0, 2, 2, 1, 0),
        (2, 2, 2, 1, 0),
    ]
