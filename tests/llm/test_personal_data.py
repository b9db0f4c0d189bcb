"""All addresses and numbers in these tests are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockwait.llm.personal_data import find_personal_data, redact, find_pii_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    make_documents_df,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    doubled = (digit * (1 + index % 2) for index, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}

FRAGMENTS = [
    *"a_@.-+ (é\n09１\u200b",
    "b.c",
    "255.",
    "256",
    "4111111111111111",
    "+1 555",
]
FRAGMENTS += [" dot ", "[at]", "two ", " at "]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_rules(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == expected
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "ann [at] example [dot] org"),
        ("email", "ann(AT)example.org"),
        ("email", "ann dot lee at mail dot example dot org"),
        ("email", "ann @ example.org"),
        ("email", "ann＠ex\u200bample．org"),
        ("email", "аnn@exаmple.оrg"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "Four one one one 1111 1111 111 one"),
        ("phone", "plus one five five five zero one zero zero"),
        ("phone", "+49 drei null 555 0100"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguised):
    text = f"😀 ｘ\u200b (dot) six seven; write to {disguised}, thanks"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_pii_spans(text)
    ] == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "We meet at noon at example.org.",
        "one or two dot points",
        "un 111111111111117",
        "Café, 3 plus 4, v1.2.3",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "one ", " at a", " ", "+1 ", "a-", "["]
)
def test_long_adversarial_texts_take_linear_time(unit):
    text = unit * 100_000 + ", ann@example.org"
    assert ("email", len(text) - 15, len(text), False) in find_pii_spans(text)


def test_edge_case_texts_have_no_spans_and_are_not_redacted(spark):
    documents = make_corpus_df(spark, EDGE_CASE_TEXTS)
    assert [
        row.spans for row in collect_by_id(find_personal_data(documents)).values()
    ] == [[]] * len(EDGE_CASE_TEXTS)
    assert collect_by_id(redact(documents)) == collect_by_id(
        documents.where("doc_id is not null")
    )


def test_duplicate_rows_are_each_reported_and_redacted(spark):
    documents = make_documents_df(
        spark, [(1, "é bob@192.0.2.1 or ann [at] example.org")] * 2
    )
    spans = [("email", 2, 15, False), ("email", 19, 39, True), ("ip", 6, 15, False)]
    assert [
        list(map(tuple, row.spans)) for row in find_personal_data(documents).collect()
    ] == [spans] * 2
    assert [row.text for row in redact(documents).collect()] == [
        "é <EMAIL> or <EMAIL>"
    ] * 2
