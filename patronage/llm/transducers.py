"""Normalize obfuscated text while tracking character offsets back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

# A transducer yields a (start, end, replacement) edit for each span it rewrites, from left to right.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic, Greek and punctuation homoglyphs, keyed by the ASCII character they resemble.
HOMOGLYPHS_BY_LETTER = {
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "κ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "v": "ν",
    "x": "х",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "Υ",
    "Z": "Ζ",
    "-": "‐‑‒–−",
    ".": "。",
}
# Soft hyphen, zero-width space, non-joiner and joiner, direction marks, word joiner and byte order mark.
INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
# The digits 0 to 9 in English, German, Spanish and French.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)

_DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_NUMBER_WORDS = _DIGITS_BY_NAME | {"plus": "+", "dash": "-", "dot": ".", "point": "."}
_NUMBER_WORD_PATTERN = re.compile(
    rf"(?<![^\W\d])(?:{'|'.join(_NUMBER_WORDS)})(?![^\W\d])"
)
_NUMBER_WORD_GAP_PATTERN = re.compile(r"[ ,().0-9-]{0,24}")
_NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_BRACKETED_SIGN_PATTERN = re.compile(
    r"[\[({<] ?(?:(at|@)|dot|\.) ?[\])}>] ?", re.IGNORECASE
)
_DOT_WORD_PATTERN = re.compile(" dot ", re.IGNORECASE)
_SPOKEN_AT_PATTERN = re.compile(
    r" (?:at|@) (?=([A-Za-z0-9-]+(?:(?:\.| dot )(?!at )[A-Za-z0-9-]+)+))", re.IGNORECASE
)
_SPOKEN_DOMAIN_PATTERN = re.compile(
    r"@[A-Za-z0-9-]+(?:(?:\.| dot )[A-Za-z0-9-]+)+", re.IGNORECASE
)
# Matches the local part of an email address in reversed text.
_REVERSED_LOCAL_PART_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]+(?: tod [A-Za-z0-9._%+-]+)*", re.IGNORECASE
)
_ADDRESS_HINT_PATTERN = re.compile(r"[0-9_]|\w\.\w| ")


class NormalizedText:
    """The result of applying transducers to a text in sequence, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer]):
        self.text = source
        self._layers: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts = []
        offset_map = []
        prev_end = 0
        output_length = 0
        for start, end, replacement in edits:
            parts += self.text[prev_end:start], replacement
            output_length += start - prev_end
            offset_map.append(
                (output_length, output_length + len(replacement), start, end)
            )
            output_length = output_length + len(replacement)
            prev_end = end
        if offset_map:
            self.text = "".join([*parts, self.text[prev_end:]])
            self._layers.append(offset_map)

    @property
    def changed(self) -> bool:
        return bool(self._layers)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]``, which must be non-empty, to its span in the source text."""
        for offset_map in reversed(self._layers):
            start = self._origin(offset_map, start)[0]
            end = self._origin(offset_map, end - 1)[1]
        return start, end

    @staticmethod
    def _origin(
        offset_map: list[tuple[int, int, int, int]], position: int
    ) -> tuple[int, int]:
        if num_prior_edits := bisect_right(
            offset_map, position, key=lambda edit: edit[0]
        ):
            _, new_end, old_start, old_end = offset_map[num_prior_edits - 1]
            if position < new_end:
                return old_start, old_end
            position += old_end - new_end
        return position, position + 1


@cache
def _normalize_character(character: str) -> str:
    if character in INVISIBLE_CHARACTERS:
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    for ascii_char, lookalikes in HOMOGLYPHS_BY_LETTER.items():
        if character in lookalikes:
            return ascii_char
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def homoglyphs(text: str) -> Iterator[Edit]:
    """Convert homoglyphs, full-width and styled forms and non-ASCII digits to ASCII, and remove invisible characters."""
    if not text.isascii():
        for match in _NON_ASCII_PATTERN.finditer(text):
            if (replacement := _normalize_character(match[0])) != match[0]:
                yield match.start(), match.end(), replacement


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``{.}`` and similar with their symbol, consuming up to one space on each side."""
    prev_end = 0
    for match in _BRACKETED_SIGN_PATTERN.finditer(text):
        start = match.start()
        if start > prev_end and text[start - 1] == " ":
            start -= 1
        prev_end = match.end()
        yield start, prev_end, "@" if match[1] else "."


def spelled_numbers(text: str) -> Iterator[Edit]:
    """Replace number words with digits and symbols when a run has at least three words or is next to a digit."""
    # Preserve offsets: the dotted capital I is the only character that gets longer when lowercased.
    lowercased = text.replace("İ", "i").lower()
    run = []
    for match in _NUMBER_WORD_PATTERN.finditer(lowercased):
        if run and not _NUMBER_WORD_GAP_PATTERN.fullmatch(
            lowercased, run[-1].end(), match.start()
        ):
            yield from _rewrite_number_run(run)
            run = []
        run.append(match)
    yield from _rewrite_number_run(run)


def _is_near_digit(word: re.Match) -> bool:
    return any(map(str.isdigit, word.string[max(word.start() - 2, 0) : word.end() + 2]))


def _rewrite_number_run(words: list[re.Match]) -> Iterator[Edit]:
    if len(words) < 3 and not any(map(_is_near_digit, words)):
        return
    text, prev_end = words[0].string, 0
    for word, next_word in zip(words, [*words[1:], None]):
        (start, end), replacement = word.span(), _NUMBER_WORDS[word[0]]
        if replacement in ".-" and start > prev_end and text[start - 1] == " ":
            start -= 1
        if next_word and text[end : next_word.start()] in (" ", "-", ", "):
            end = next_word.start()
        elif not replacement.isdigit() and text.startswith(" ", end):
            end += 1
        prev_end = end
        yield start, end, replacement


def _find_local_part(reversed_text: str, end: int, min_start: int = 0) -> str:
    """Return the email local part ending at ``end``, including spelled-out dots. Offsets refer to the unreversed text."""
    match = _REVERSED_LOCAL_PART_PATTERN.match(
        reversed_text, len(reversed_text) - end, len(reversed_text) - min_start
    )
    return match[0][::-1] if match else ""


def spoken_at(text: str) -> Iterator[Edit]:
    """Replace a space-padded ``@`` or the word ``at`` before a domain with ``@``.

    To avoid false positives such as "Look at example.com" and "at the dot com firm", the word also requires one of:
    uppercase ``AT``, a spelled-out dot that does not follow an article, or a local part that is not a plain word.
    """
    matches = list(_SPOKEN_AT_PATTERN.finditer(text))
    reversed_text = text[::-1] if matches else ""
    for match in matches:
        local_part = _find_local_part(reversed_text, match.start())
        tld = re.split("[. ]", match[1])[-1]
        is_explicit_at = (
            match[0] == " @ " or match[0].isupper() and not match[1].isupper()
        )
        has_spoken_dot = " " in match[1] and not match[1].lower().startswith(
            ("a dot", "the dot")
        )
        is_likely_email = (
            is_explicit_at or has_spoken_dot or _ADDRESS_HINT_PATTERN.search(local_part)
        )
        if local_part and is_likely_email and len(tld) > 1 and tld.isalpha():
            yield match.start(), match.end(), "@"


def spoken_dots(text: str) -> Iterator[Edit]:
    """Replace the word ``dot`` with ``.`` in the local part and domain of an email address."""
    domains = list(_SPOKEN_DOMAIN_PATTERN.finditer(text)) if "@" in text else []
    reversed_text = text[::-1] if domains else ""
    prev_end = 0
    for domain in domains:
        start = domain.start() - len(
            _find_local_part(reversed_text, domain.start(), prev_end)
        )
        prev_end = domain.end()
        for dot in _DOT_WORD_PATTERN.finditer(text, start, prev_end):
            yield dot.start(), dot.end(), "."


TRANSDUCERS = homoglyphs, bracketed_signs, spelled_numbers, spoken_at, spoken_dots
