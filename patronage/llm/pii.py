"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is normalized by transducers that undo homoglyphs, spelled-out digits and at/dot obfuscation. The detectors
run on the normalized text, and their matches are mapped back to offsets in the original. They also run on the
original text, so that normalization cannot hide an identifier that was not obfuscated.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronage.llm.tasks import with_text_columns
from patronage.llm.transducers import TRANSDUCERS, NormalizedText, Transducer

_SPANS_SCHEMA = (
    "pii array<struct<kind string, start bigint, end bigint, disguised boolean>>"
)

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Match only from the first digit of a run to keep the search linear on long digit runs.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match at ``text[start:end]``, in code points. ``disguised`` means it was found only after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Add a ``pii`` column with the spans in each full text, ordered by kind (email, ip, card, phone) and then start.

    Spans of different kinds may overlap. Null or empty text has no spans. Does not shuffle.
    """
    return with_text_columns(
        docs,
        lambda texts: [[detect_spans(text, transducers) for text in texts]],
        _SPANS_SCHEMA,
    )


def redact_pii(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Like :func:`find_pii`, but also add ``redacted``, the text with spans replaced by placeholders like ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text is redacted to an empty string.
    """

    def redact_batch(texts: list[str]):
        spans = [detect_spans(text, transducers) for text in texts]
        return [spans, list(map(_redact_text, texts, spans))]

    return with_text_columns(docs, redact_batch, f"{_SPANS_SCHEMA}, redacted string")


def detect_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[Span]:
    """Return the plain PII spans in a text, plus obfuscated spans not contained in a plain span of the same kind."""
    normalized = NormalizedText(text, transducers)
    spans = []
    for kind, detect in DETECTORS.items():
        plain_matches = list(detect(text))
        normalized_matches = (
            {normalized.source_span(*span) for span in detect(normalized.text)}
            if normalized.changed
            else ()
        )
        plain_spans = [Span(kind, *span, False) for span in plain_matches]
        spans += sorted(
            plain_spans
            + [
                Span(kind, *span, True)
                for span in normalized_matches
                if not _is_contained(span, plain_matches)
            ]
        )
    return spans


def _is_contained(span: tuple[int, int], sorted_spans: list[tuple[int, int]]) -> bool:
    """Check whether ``span`` is contained in one of ``sorted_spans``, which must be sorted and disjoint."""
    index = bisect_left(sorted_spans, span[1], key=lambda other: other[1])
    return index < len(sorted_spans) and sorted_spans[index][0] <= span[0]


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost, non-overlapping email spans. Anchoring the search on ``@`` keeps it fast on long letter runs."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain.start()
        min_start = domain.end() if has_local_part else domain.start()
        if has_local_part:
            yield start, domain.end()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _make_detector(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


DETECTORS = {
    "email": _find_emails,
    "ip": _make_detector(_IP_PATTERN, _is_ip),
    "card": _make_detector(_CARD_PATTERN, _is_card),
    "phone": _make_detector(_PHONE_PATTERN, _is_phone),
}
