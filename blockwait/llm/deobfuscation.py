"""Transducers that normalize obfuscated PII while tracking character offsets in the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

# An edit is (start, end, replacement), with an exclusive end. A transducer yields a text's edits from left to right.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Edit]]

# Homoglyphs that Unicode normalization doesn't map to ASCII, paired by position with their ASCII equivalents.
_HOMOGLYPHS = (
    ("АВЕЅІЈКМНОРСТУХаеѕіјорсух", "ABESIJKMHOPCTYXaesijopcyx"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ", "ABEZHIKMNOPTYXaivop"),
    ("‐‑‒–−。", "-----."),
)

# Soft hyphen, zero-width space, non-joiner, joiner, word joiner and byte order mark.
_INVISIBLE_CODE_POINTS = (0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)

# Digit names in English, German, French and Spanish, followed by those that are also common words.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_AMBIGUOUS_DIGIT_NAMES = {"one", "null", "un", "sept", "neuf", "uno", "dos"}
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# The names of "@" and "." in the same languages.
_AT_NAMES = "at|arobase|arroba"
_DOT_NAMES = "dot|punkt|point|punto"


def _build_ascii_forms() -> dict[str, str]:
    forms = dict.fromkeys(map(chr, _INVISIBLE_CODE_POINTS), "")
    for char in map(chr, range(0x80, 0x20000)):
        normalized = str(unicodedata.decimal(char, unicodedata.normalize("NFKC", char)))
        if len(normalized) == 1 and normalized.isascii():
            forms[char] = normalized
    for homoglyphs, normalized in _HOMOGLYPHS:
        forms.update(zip(homoglyphs, normalized, strict=True))
    return forms


def _bracketed_pattern(names: str) -> str:
    return rf"[(\[{{<] ?(?:{names}) ?[)\]}}>]"


_ASCII_FORMS = _build_ascii_forms()
_UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7f\xc0-\xff]")

_DIGIT_NAME = "|".join(sorted(_DIGITS, key=len, reverse=True))
_SPELLED_RUN = re.compile(
    rf"\b(?:{_DIGIT_NAME})\b(?:[ ().0-9-]++(?:{_DIGIT_NAME})\b)*+", re.IGNORECASE
)
_NAME_AND_GAP = re.compile(r"([^\W\d]+)(?:[ -](?=[^\W\d]))?")
_SPELLED_PLUS = re.compile(r"plus(?<!\wplus) ?(?=[0-9])", re.IGNORECASE)

_BRACKETED_SIGN = re.compile(
    _bracketed_pattern(rf"(?P<at>{_AT_NAMES}|@)|{_DOT_NAMES}|\.") + " ?", re.IGNORECASE
)
_OBFUSCATED_DOT = (
    rf"(?: (?:{_DOT_NAMES}) | ?{_bracketed_pattern(_DOT_NAMES + '|[.]')} ?)"
)
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
# A bare "at" is a common word, so only match it before a domain that also contains an obfuscated dot.
_BARE_AT = (
    rf"(?:{_AT_NAMES})(?= (?:{_DOMAIN_LABEL}\.)*+{_DOMAIN_LABEL}{_OBFUSCATED_DOT}[a-z])"
)
_BARE_SIGN = re.compile(
    rf" (?:(?P<at>@|{_BARE_AT})|{_DOT_NAMES}) (?=\w)", re.IGNORECASE
)


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that map homoglyphs to ASCII and remove invisible characters. Accents are preserved."""
    for match in _UNUSUAL_CHARACTER.finditer(text):
        if match[0] in _ASCII_FORMS:
            yield *match.span(), _ASCII_FORMS[match[0]]


def read_bare_signs(text: str) -> Iterator[Edit]:
    """Turn ``ann at example dot org`` into ``ann@example.org``."""
    for match in _BARE_SIGN.finditer(text):
        yield *match.span(), "@" if match["at"] else "."


def read_bracketed_signs(text: str) -> Iterator[Edit]:
    """Turn ``ann [at] example(dot)org`` into ``ann@example.org``."""
    last_end = 0
    for match in _BRACKETED_SIGN.finditer(text):
        start = match.start() - text.endswith(" ", last_end, match.start())
        last_end = match.end()
        yield start, last_end, "@" if match["at"] else "."


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that normalize ``five five five 0100`` to ``555 0100``.

    Runs of only one or two ambiguous words, such as French ``un``, are left unchanged.
    """
    for run in _SPELLED_RUN.finditer(text):
        matches = [
            match
            for match in _NAME_AND_GAP.finditer(text, *run.span())
            if match[1].lower() in _DIGITS
        ]
        if len(matches) > 2 or any(
            match[1].lower() not in _AMBIGUOUS_DIGIT_NAMES for match in matches
        ):
            yield from ((*match.span(), _DIGITS[match[1].lower()]) for match in matches)


def read_spelled_plus(text: str) -> Iterator[Edit]:
    """Yield edits that normalize ``plus 44`` to ``+44``."""
    return ((*match.span(), "+") for match in _SPELLED_PLUS.finditer(text))


TRANSDUCERS: tuple[Transducer, ...] = (
    fold_homoglyphs,
    read_bare_signs,
    read_bracketed_signs,
    read_spelled_digits,
    read_spelled_plus,
)


@dataclass(frozen=True)
class _Alignment:
    """One transducer's edits and the start offset of each replacement in its output."""

    edits: list[Edit]
    output_starts: list[int]

    def origin(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        index = bisect_right(self.output_starts, position) - 1
        if index < 0:
            return position, position + 1
        start, end, replacement = self.edits[index]
        offset_past_edit = position - self.output_starts[index] - len(replacement)
        return (
            (start, end)
            if offset_past_edit < 0
            else (end + offset_past_edit, end + offset_past_edit + 1)
        )


class NormalizedText:
    """Text with all transducers applied, whose spans can be mapped back to the original."""

    def __init__(
        self, original: str, transducers: tuple[Transducer, ...] = TRANSDUCERS
    ):
        self.text = original
        self._alignments: list[_Alignment] = []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self._rewrite(edits)

    def _rewrite(self, edits: list[Edit]) -> None:
        parts = []
        output_starts = []
        last_end = 0
        length_delta = 0
        for start, end, replacement in edits:
            parts += self.text[last_end:start], replacement
            output_starts.append(start + length_delta)
            last_end = end
            length_delta = length_delta + len(replacement) - (end - start)
        self.text = "".join([*parts, self.text[last_end:]])
        self._alignments.append(_Alignment(edits, output_starts))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text to the shortest original span that produced it."""
        for alignment in reversed(self._alignments):
            start = alignment.origin(start)[0]
            end = alignment.origin(end - 1)[1]
        return start, end
