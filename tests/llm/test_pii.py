"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.pii import redact_pii, detect_spans
from patronage.llm.transducers import TRANSDUCERS, NormalizedText
from tests.llm.corpora import (
    create_corpus,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

PII_FRAGMENTS = [
    *"a1.@ -+_(0é",
    "255",
    "256",
    "b.co",
    "1.2.3",
    "4111 1111 ",
    "11111111",
    "+44 20",
    "x@y",
]
OBFUSCATIONS = [
    " at ",
    " dot ",
    " [at] ",
    "(dot)",
    "one ",
    "Two ",
    "dot ",
    "plus ",
    "\u200b",
    "а",
    "⑩",
    "ﬁ",
    "İ",
    "😀",
]


def find_pii_with_reference_patterns(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                int(c)
                for i, digit in enumerate(reversed(digits))
                for c in str(digit * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.sampled_from(PII_FRAGMENTS * 3 + OBFUSCATIONS), max_size=30).map(
        "".join
    )
)
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in detect_spans(text) if not span.disguised
    ] == find_pii_with_reference_patterns(text)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(PII_FRAGMENTS + OBFUSCATIONS * 2), max_size=20).map(
        "".join
    )
)
def test_normalized_characters_map_to_ordered_source_spans(text):
    normalized = NormalizedText(text, TRANSDUCERS)
    source_spans = [
        normalized.source_span(pos, pos + 1) for pos in range(len(normalized.text))
    ]
    assert source_spans == sorted(source_spans) and all(
        0 <= start < end <= len(text) for start, end in source_spans
    )
    assert all(
        text[slice(*span)] == "😀"
        for span, char in zip(source_spans, normalized.text)
        if char == "😀"
    )


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane(AT)example{.}co(dot)uk"),
        ("email", "jane dot doe at mail dot example dot com"),
        ("email", "jane.doe7 at example.com"),
        ("email", "jane AT example.com"),
        ("email", "jane @ example.com"),
        ("email", "jаnе＠ехаmple．com"),
        ("email", "ja\u200bne@exam\u00adple.com"),
        ("email", "jаne@example.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("card", "four111 1111 1111 1111"),
        ("card", "4111 1111 1111 111 one"),
        ("card", "４１１１ １１１１ １１１１ ١١١١"),
        ("phone", "plus one five five five, five five five, zero one nine nine"),
        ("phone", "+49 drei null eins zwei drei vier fünf sechs"),
        ("phone", "+1 (555) five-five-five 0199"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, disguise):
    prefix = "😀 ﬁrst\u200b, write: "
    spans = [
        span[:3]
        for span in detect_spans(f"{prefix}{disguise}; thanks")
        if span.disguised
    ]
    assert spans == [(kind, len(prefix), len(prefix) + len(disguise))]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for more.",
        "We met at noon. Dot came at 3.30 and left at five.",
        "She worked at the dot com firm.",
        "One, two, three, four, five: count again.",
        "four one one one 1111 1111 one one one two",
        "Версия 1.2.3 вышла.",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert detect_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a@",
        "+1 ",
        "one ",
        "a dot ",
        "a at b dot ",
        "at dot ",
        "[at]",
        "а",
    ],
)
def test_detection_runs_in_linear_time_on_repetitive_text(unit):
    start_time = time.process_time()
    detect_spans(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_redacts_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "to jo [at] example.org or 192.0.2.1", "to <EMAIL> or <IP>"),
        *[(3, "root@192.0.2.1!", "<EMAIL>!")] * 2,
        (4, f"{long_text} +1 555 555 0199", f"{long_text} <PHONE>"),
    ]
    rows = redact_pii(
        with_conflicting_columns(create_corpus(spark, [case[:2] for case in cases]))
    ).collect()
    assert Counter((row.doc_id, row.redacted) for row in rows) == Counter(
        case[::2] for case in cases
    )
    assert {row.doc_id: len(row.pii) for row in rows} == {
        1: 0,
        2: 0,
        None: 2,
        3: 2,
        4: 1,
    }
    assert preserves_conflicting_columns(rows)


def test_handles_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid byte.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "concat(string(X'FF'), ' a@b.co') AS text"
    )
    assert redact_pii(docs).select("redacted").first()[0] == "\ufffd <EMAIL>"
