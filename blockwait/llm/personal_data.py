"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs on the original text and again after deobfuscation. Spans from the second pass are mapped back, so all
offsets refer to the original text. Each text is processed in linear time, without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from blockwait.llm.batches import limit_arrow_batch_size, map_texts
from blockwait.llm.corpus import select_texts
from blockwait.llm.deobfuscation import NormalizedText

PII_TYPES = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind is only there to avoid retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match in code point offsets, end exclusive. ``disguised`` marks matches found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the leftmost email spans, anchoring on "@" to avoid backtracking over long words."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 8 <= sum(map(str.isdigit, candidate)) <= 15


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted in ``PII_TYPES`` order and then by position."""
    matches = {identifier: False for identifier in _find_identifiers(text)}
    normalized = NormalizedText(text)
    if normalized.text != text:
        for kind, start, end in _find_identifiers(normalized.text):
            matches.setdefault((kind, *normalized.source_span(start, end)), True)
    spans = (
        Span(*identifier, is_obfuscated)
        for identifier, is_obfuscated in matches.items()
    )
    return sorted(
        spans, key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end)
    )


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (see :class:`Span`) for each input row, including duplicates.

    For each PII type, the leftmost non-overlapping matches are validated. An IP address needs octets of at most 255, a
    card number 16 to 19 digits that pass the Luhn check, and a phone number a "+" and 8 to 15 digits. Invalid matches
    are dropped without retrying their substrings. Deobfuscation can only add spans. An empty text has no spans.

    Texts are not truncated, and null text is treated as empty. Rows with a null ID are dropped, extra columns are
    ignored regardless of name, and empty input produces no rows.
    """
    return map_texts(
        select_texts(documents),
        lambda chunk: [[find_pii_spans(text) for text in chunk.to_pylist()]],
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>",
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's placeholder. Null text stays null.
    """

    @arrow_udf("string")
    def redact_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (text and _redact_text(text) for text in batch.to_pylist()), pa.string()
        )

    valid_docs = limit_arrow_batch_size(documents).where(col("doc_id").isNotNull())
    return valid_docs.withColumn("text", redact_batch(col("text").cast("string")))
